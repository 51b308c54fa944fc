"""Budget data pipelines.

Each package contains modules of DataFrame transformations and a ``jobs`` module with the entry
points, which take a SparkSession and storage locations. A ``sql`` folder defines the expected
results in DuckDB SQL, as an independent reference implementation to test the jobs against.
"""

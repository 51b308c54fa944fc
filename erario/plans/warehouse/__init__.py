"""The seven warehouse models, from raw tables to the star schema, and their data quality checks."""

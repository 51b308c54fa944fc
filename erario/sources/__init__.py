"""Sources and sinks for input tables, stored tables and data lake files."""

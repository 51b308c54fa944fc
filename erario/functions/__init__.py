"""Column expressions that take and return Spark columns and never trigger a shuffle."""

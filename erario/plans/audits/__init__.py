"""Data quality audits and profiling for the warehouse."""

"""Exploratory profiling of ingested datasets: shapes, columns, statistics and previews."""

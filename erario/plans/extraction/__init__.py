"""Extraction of budget records from PDF reports, with per-PDF checkpointing and merging."""

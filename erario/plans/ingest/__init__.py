"""Ingest the catalogue, CSV datasets and PDF reports from fetch logs into the lake.

Fetching happens upstream. These jobs read the logged API responses, pages and downloads.
"""

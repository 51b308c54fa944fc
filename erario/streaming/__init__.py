"""Incremental jobs: each run processes the input files added since the previous run, then stops.

Fetch logs can arrive months late and no row may be dropped, so no job sets a watermark. Instead,
each job maintains per-key state that is independent of row order and batch boundaries.
"""

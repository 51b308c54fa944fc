"""End-to-end pipelines that orchestrate the other jobs: the initial load and the weekly refresh."""

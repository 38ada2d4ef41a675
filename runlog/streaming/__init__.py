"""Structured Streaming jobs: follow output, run status, continuous ingestion."""

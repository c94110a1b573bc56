"""Structured Streaming jobs: incremental ingest and hourly maxima."""

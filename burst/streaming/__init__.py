"""Structured Streaming jobs: the live division summary and the export ingest."""

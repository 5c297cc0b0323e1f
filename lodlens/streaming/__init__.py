"""Structured Streaming jobs: ingest dump lines and apply change feeds as they arrive."""

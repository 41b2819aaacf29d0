"""Structured Streaming jobs: replay-safe ingest of the topic and live rollups."""

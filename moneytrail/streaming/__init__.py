"""Structured Streaming jobs: ingestion and its downstream monitors."""

"""Streaming ingestion of landed files and per-batch warehouse refresh."""

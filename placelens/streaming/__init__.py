"""Structured Streaming ingestion of landed review lines."""

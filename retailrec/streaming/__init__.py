"""Structured Streaming versions of sales ingest and popularity."""

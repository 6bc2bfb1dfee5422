"""Structured Streaming versions of the ingest and index jobs."""

"""Structured Streaming versions of the ingest, aggregate and lookup jobs."""

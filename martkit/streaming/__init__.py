"""Structured Streaming versions of the load and reporting jobs."""

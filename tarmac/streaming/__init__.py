"""Structured Streaming versions of the load, the revision merge and running statistics."""

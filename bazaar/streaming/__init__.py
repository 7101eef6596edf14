"""Structured Streaming versions of the loaders and the running aggregates."""

"""Structured Streaming versions of the load and of the live charts."""

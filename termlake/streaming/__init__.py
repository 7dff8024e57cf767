"""Structured Streaming jobs that update tables incrementally as rows and log records arrive."""

"""Structured Streaming jobs that incrementally update counts, centers and selections."""

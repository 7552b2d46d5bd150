"""Batch jobs that read files or write tables."""

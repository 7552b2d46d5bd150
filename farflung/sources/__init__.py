"""Readers and writers for text files, Parquet tables and incrementally updated tables."""

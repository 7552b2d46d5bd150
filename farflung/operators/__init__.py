"""Operators that transform DataFrames of records or points into result DataFrames."""

"""Transformations from DataFrames to DataFrames. None changes a session setting."""

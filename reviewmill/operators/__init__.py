"""Transformations from DataFrames to DataFrames. None of them owns a session or an input path."""

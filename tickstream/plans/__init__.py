"""Batch jobs over stored tables. Each takes (spark, folder) and returns a DataFrame."""

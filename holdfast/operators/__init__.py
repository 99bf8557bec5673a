"""Operators that take DataFrames and column names and return DataFrames or fitted state."""

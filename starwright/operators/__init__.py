"""Reusable warehouse operators that take and return DataFrames."""

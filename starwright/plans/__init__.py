"""Batch jobs. Each takes a SparkSession and a warehouse location, and returns a DataFrame."""

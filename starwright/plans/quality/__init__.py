"""Data quality checks for extracts, staging, SCD2 histories and facts. They report violations without failing."""

"""Data sources and sinks: CSV extracts, warehouse storage and shared scratch space."""

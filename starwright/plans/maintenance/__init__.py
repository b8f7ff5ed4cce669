"""Repair and conform existing facts, geography and customer accounts."""

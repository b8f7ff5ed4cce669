"""Shared test helpers for building small synthetic tables and comparing results."""

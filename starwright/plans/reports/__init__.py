"""Read-only business reports on the star schema and its marts."""

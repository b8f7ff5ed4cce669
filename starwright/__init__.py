"""Starwright: an order-line warehouse on Apache Spark, from CSV extract to star schema, marts and quality checks.

``starwright.jobs`` exports every job; ``python -m starwright`` runs one from the command line.
"""

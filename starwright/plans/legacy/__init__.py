"""Loads that reproduce the logic of a hand-written SQL warehouse, for reconciliation during a migration.

That logic keeps every variant of a customer or product, compares prices as unrounded floats, and joins
destinations at city level only. It produces multiple current versions and duplicate fact rows, which these jobs
reproduce intentionally. New warehouses should use the jobs in ``loading`` and ``history``.
"""

"""Window helpers for ranking and comparing the rows of an aggregated summary."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def summary_window() -> WindowSpec:
    """Return an unpartitioned window for a summary by market, region, shipping mode or category.

    The size of such a summary depends on the cardinality of those columns, not on the number of order lines,
    and a window avoids the second fact table scan that a subquery would need. Never use it on order lines
    or dimension members.
    """
    return Window.partitionBy()


def rank_by(value: str, window: WindowSpec) -> Column:
    """Rank rows by descending value, starting at 1. Ties share a rank and leave gaps; null values get a null rank."""
    rank = F.rank().over(window.orderBy(F.desc_nulls_last(value)))
    return F.when(F.isnotnull(value), rank).cast("bigint")

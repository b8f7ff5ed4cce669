"""Build the date dimension and the Type 1 dimensions, whose members are distinct combinations of staged values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key, date_from_key, order_day
from starwright.model import LookupDimension
from starwright.operators.joins import KeyProfile, lookup_join
from starwright.operators.keys import with_dense_keys, with_surrogate_keys


def distinct_order_dates(lines: DataFrame) -> DataFrame:
    """Return the distinct order dates of the staged lines as ``full_date``."""
    return (
        lines.filter("order_date_dateorders IS NOT NULL")
        .select(order_day().alias("full_date"))
        .distinct()
    )


def distinct_fact_dates(facts: DataFrame) -> DataFrame:
    """Return the distinct valid dates referenced by the fact rows as ``full_date``."""
    return (
        facts.select("date_id")
        .distinct()
        .select(date_from_key().alias("full_date"))
        .dropna()
    )


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each ``full_date``. ``day_of_week`` runs from 0 (Sunday) to 6 (Saturday)."""
    return dates.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
    )


def build_initial_members(lines: DataFrame, dimension: LookupDimension) -> DataFrame:
    """Build a dimension from the distinct members in the staged lines, with consecutive keys starting at 1."""
    members = lines.select(*dimension.member_columns).distinct()
    return with_dense_keys(
        members, dimension.surrogate_key, dimension.member_columns
    ).withColumns(dimension.derived())


def find_new_combinations(
    lines: DataFrame, existing_members: DataFrame, dimension: LookupDimension
) -> DataFrame:
    """Return staged member combinations missing from ``existing_members``, with their ``staged_rows`` counts."""
    columns = dimension.member_columns
    combined = lines.selectExpr(*columns, "false AS is_stored").union(
        existing_members.selectExpr(*columns, "true")
    )
    counts = combined.groupBy(*columns).agg(
        F.expr("max(is_stored) AS is_stored"), F.expr("count(*) AS staged_rows")
    )
    return counts.filter("NOT is_stored").drop("is_stored")


def build_new_members(
    lines: DataFrame,
    existing_members: DataFrame,
    dimension: LookupDimension,
    last_key: int,
) -> DataFrame:
    """Build members from ``find_new_combinations``, assigning surrogate keys greater than ``last_key``."""
    new_members = find_new_combinations(lines, existing_members, dimension).drop(
        "staged_rows"
    )
    return with_surrogate_keys(
        new_members, dimension.surrogate_key, dimension.member_columns, last_key
    )


def with_member_key(
    df: DataFrame,
    existing_members: DataFrame,
    dimension: LookupDimension,
    profile: DataFrame | KeyProfile,
) -> DataFrame:
    """Replace the member columns with the matching member's surrogate key, or null if unmatched.

    The join is null-safe. Duplicate members resolve to their lowest key to prevent join fan-out.
    """
    columns = dimension.member_columns
    key = dimension.surrogate_key
    members = existing_members.groupBy(*columns).agg(F.expr(f"min({key}) AS {key}"))
    return lookup_join(
        df, members, columns, "left", null_safe=True, profile=profile
    ).drop(*columns)

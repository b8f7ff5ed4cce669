"""Primary and foreign key checks on written rows, since Parquet cannot enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.functions.dates import date_from_key
from starwright.operators.rows import union_all


def require_primary_key(df: DataFrame, key: str) -> int:
    """Raise ``IntegrityError`` on a null or duplicate key; otherwise return the maximum key, or 0 for empty input."""
    keys = df.groupBy(key).agg(F.expr(f"count(*) > 1 OR {key} IS NULL AS is_fault"))
    max_key, is_violation = keys.orderBy(F.desc("is_fault"), F.desc(key)).first() or (
        0,
        False,
    )
    if is_violation:
        raise IntegrityError(
            f"{key} must be unique and never null, which {max_key} is not"
        )
    return max_key


def key_usage(
    facts: DataFrame, dimensions: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Count ``fact_rows`` per ``key_column`` and ``key_value``, and flag keys found in the dimension as ``is_stored``.

    ``dimensions`` maps each key column to its table. One scan of the facts and one aggregation
    cover all of them; there are no joins, so hot keys and large dimensions add no join cost.
    """
    keys_sql = ", ".join(f"bigint({key})" for key in dimensions)
    fact_keys = facts.selectExpr(
        f"posexplode(array({keys_sql})) AS (position, key_value)", "true AS is_fact"
    )
    dimension_keys = (
        table.selectExpr(
            f"{position} AS position", f"bigint({key}) AS key_value", "false AS is_fact"
        )
        for position, (key, table) in enumerate(dimensions.items())
        if table is not None
    )
    return (
        union_all([fact_keys, *dimension_keys])
        .groupBy("position", "key_value")
        .agg(
            F.expr("count_if(is_fact) AS fact_rows"),
            F.expr("NOT every(is_fact) AS is_stored"),
        )
        .filter("fact_rows > 0")
        .select(
            F.get(F.lit([*dimensions]), "position").alias("key_column"),
            "key_value",
            "fact_rows",
            "is_stored",
        )
    )


def dangling_keys(usage: DataFrame, has_calendar: bool) -> DataFrame:
    """Return the ``key_usage`` rows for orphaned foreign keys. Without a calendar, any valid date key is accepted."""
    orphans = usage.filter("key_value IS NOT NULL AND NOT is_stored").drop("is_stored")
    is_valid_date = (F.col("key_column") == "date_id") & date_from_key(
        "key_value"
    ).isNotNull()
    return orphans if has_calendar else orphans.filter(~is_valid_date)


def require_foreign_keys(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    required: Sequence[str] = ("customer_sk", "product_sk"),
) -> None:
    """Raise ``IntegrityError`` if a fact row has a null ``required`` key or a key missing from its dimension."""
    is_violation = F.when(
        F.isnull("key_value"), F.col("key_column").isin(list(required))
    ).otherwise(~F.col("is_stored"))
    violation = (
        key_usage(facts, dimensions)
        .filter(is_violation)
        .orderBy(F.desc("fact_rows"))
        .first()
    )
    if violation:
        raise IntegrityError(
            f"{violation.fact_rows} fact rows have {violation.key_column} {violation.key_value}, which is unknown"
        )

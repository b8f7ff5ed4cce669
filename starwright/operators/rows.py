"""Skew-tolerant deduplication, change detection and previous-row lookups."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.sources.scratch import materialize_with_counts

# Maximum number of duplicate line ids to broadcast (8 MB of keys).
_MOST_BROADCAST_IDS = 1_000_000

# Versions with the same natural key and start date are sorted in blocks of this many consecutive surrogate keys.
_KEYS_PER_BLOCK = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def distinct_lines(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the distinct combinations of ``order_item_id`` and ``columns`` in the staged lines."""
    return lines.select("order_item_id", *columns).distinct()


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep one full row per order line and count its ``copies``. Lines with a null id are deduplicated by content.

    Ids are counted first so that only rows with a duplicate or null id are shuffled.
    If there are too many duplicate ids to broadcast, all rows are shuffled once.
    """
    counts = lines.groupBy("order_item_id").count()
    duplicate_ids, duplicate_id_count = materialize_with_counts(
        counts.filter("count > 1").select("order_item_id")
    )
    if duplicate_id_count > _MOST_BROADCAST_IDS:
        return _merge_duplicates(lines)

    flagged = lines.join(
        F.broadcast(duplicate_ids.withColumn("_repeats", F.lit(True))),
        "order_item_id",
        "left",
    )
    has_unique_id = F.isnotnull("order_item_id") & F.isnull("_repeats")
    unique_lines, possible_duplicates = (
        flagged.filter(condition).select(lines.columns)
        for condition in (has_unique_id, ~has_unique_id)
    )
    return unique_lines.selectExpr("*", "1L AS copies").unionByName(
        _merge_duplicates(possible_duplicates)
    )


def _merge_duplicates(lines: DataFrame) -> DataFrame:
    fallback_key = F.expr("CASE WHEN order_item_id IS NULL THEN to_json(_line) END")
    grouped = lines.withColumn("_line", F.struct("*")).groupBy(
        "order_item_id", fallback_key
    )
    return grouped.agg(
        F.max("_line").alias("_line"), F.count("*").alias("copies")
    ).select("_line.*", "copies")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns. Nulls sort first and the other columns break ties.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order)),
    ]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) AS _last")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_last.{name}" for name in df.columns)
    )


def find_change_points(
    df: DataFrame, keys: Sequence[str], date_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row where its ``tracked_columns`` change.

    Adds ``is_first_run`` and ``next_run_on``, the date of the next change. Expects one row per key
    and ``date_column``, which limits each window partition to the number of distinct dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_column)
    state = F.struct(*tracked_columns)
    return (
        df.withColumn("_before", F.lag(state).over(window))
        .filter(~state.eqNullSafe(F.col("_before")))
        .withColumns(
            {
                "is_first_run": F.isnull("_before"),
                "next_run_on": F.lead(date_column).over(window),
            }
        )
        .drop("_before")
    )


def with_previous_version(
    versions: DataFrame, natural_key: str, surrogate_key: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the prior version's ``columns``, ordered by start date and then surrogate key.

    It is null for a key's first version. To support any number of versions per key, the window is
    partitioned into bounded blocks, and each block's last version is carried over to the next block.
    """
    block_keys = [natural_key, "effective_from", "_block"]
    versions_with_block = versions.withColumns(
        {
            "_block": F.expr(f"{surrogate_key} div {_KEYS_PER_BLOCK}"),
            "_own": F.struct(*columns),
        }
    )
    carryover_rows = (
        versions_with_block.groupBy(*block_keys)
        .agg(F.max_by("_own", surrogate_key).alias("_own"))
        .withColumn(
            "_own",
            F.lag("_own").over(
                Window.partitionBy(natural_key).orderBy(*block_keys[1:])
            ),
        )
    )
    # Carryover rows have a null surrogate key, so they sort first within their block.
    block_window = Window.partitionBy(*block_keys).orderBy(
        F.asc_nulls_first(surrogate_key)
    )
    return (
        versions_with_block.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn("previous", F.lag("_own").over(block_window))
        .filter(F.isnotnull(surrogate_key))
        .drop("_block", "_own")
    )

"""Deterministic, parallel surrogate key generation.

Rows are hashed into buckets and numbered within each bucket, ordered by their identifying columns.
Unlike hashes, the keys cannot collide. Unlike ``monotonically_increasing_id``, they depend only
on the data, so task retries and reruns generate the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_BUCKETS = 2**14


def _with_bucket_row_numbers(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    # Spark knows the masked hash is non-nullable, so joining on it adds no null filter that would prevent scan reuse.
    bucketed = df.withColumn(
        "_lane", F.xxhash64(*id_columns).bitwiseAND(_NUM_BUCKETS - 1)
    )
    return bucketed.withColumn(
        "_place",
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*id_columns))
        .cast("long"),
    )


def with_surrogate_keys(
    df: DataFrame, key: str, id_columns: Sequence[str], last_key: int = 0
) -> DataFrame:
    """Prepend a unique ``key`` greater than ``last_key`` to rows that are distinct on ``id_columns``, allowing gaps."""
    key_sql = f"{last_key}L + (_place - 1) * {_NUM_BUCKETS} + _lane + 1"
    return _with_bucket_row_numbers(df, id_columns).selectExpr(
        f"{key_sql} AS {key}", *df.columns
    )


def with_dense_keys(df: DataFrame, key: str, id_columns: Sequence[str]) -> DataFrame:
    """Prepend a ``key`` like ``with_surrogate_keys``, but numbered consecutively from 1."""
    numbered = _with_bucket_row_numbers(df, id_columns)
    # One row per bucket regardless of input size, so a single-partition window and a broadcast are safe.
    bucket_sizes = numbered.groupBy("_lane").count()
    bucket_offsets = bucket_sizes.selectExpr(
        "_lane", "sum(count) OVER (ORDER BY _lane) - count AS _start"
    )
    return numbered.join(F.broadcast(bucket_offsets), "_lane").selectExpr(
        f"_start + _place AS {key}", *df.columns
    )

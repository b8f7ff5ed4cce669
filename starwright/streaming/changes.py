"""Convert a stream containing duplicates and updates into additive changes.

Both stateful operators are streaming aggregations. Unlike ``dropDuplicates`` or a Python state function, they
use partial aggregation before the shuffle, so a heavily duplicated key does not cause skew.
They identify micro-batches by ``current_timestamp``, which Spark fixes per batch and preserves on replay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears."""
    return (
        df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.expr("min(_batch) = max(_batch) AS _is_new"),
            *(
                F.expr(f"first({name}) AS {name}")
                for name in df.columns
                if name not in keys
            ),
        )
        .filter("_is_new")
        .select(df.columns)
    )


def build_changelog(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Emit the latest row by ``order_by`` for each key in a micro-batch, and retract its previous latest row.

    The latest row has ``weight`` 1 and the retraction has ``weight`` -1.
    """
    columns = [order_by, *(name for name in df.columns if name not in (key, order_by))]
    previous_state_sql = (
        "array_max(filter(states, state -> state._batch != current_timestamp()))"
    )
    return (
        df.withColumn("_batch", F.current_timestamp())
        .groupBy(key)
        .agg(F.collect_set(F.struct(*columns, "_batch")).alias("states"))
        .selectExpr(
            f"stack(2, array_max(states), 1, {previous_state_sql}, -1) AS (state, weight)"
        )
        .filter("state IS NOT NULL")
        .select("weight", *(f"state.{name}" for name in columns))
    )


def add_to_totals(
    totals: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``changes`` to the matching columns of ``totals`` per key, preserving the data types."""
    sums = (
        F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in totals.dtypes
        if name not in keys
    )
    return totals.unionByName(changes).groupBy(*keys).agg(*sums)

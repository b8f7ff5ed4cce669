"""Order documents within queues, such as one per source, without moving a whole queue into a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import array_literal, get_shuffle_partitions

Source = str | None

# A mixture specifies a weight per source, so its sources are held in memory. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

_BUCKETS_PER_PARTITION = 8


def in_source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, with nulls last."""
    return source is None, source or ""


def collect_source_sizes(df: DataFrame) -> dict[Source, int]:
    """Return the total ``size`` of each ``source``, in source order. Null is treated as its own source."""
    totals = dict(
        df.groupBy("source")
        .agg(F.sum("size"))
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mixture takes at most {MAX_SOURCES} sources; map them to coarser ones first."
        )
    return {source: totals[source] for source in sorted(totals, key=in_source_order)}


def with_queue_numbers(df: DataFrame, sources: list[Source]) -> DataFrame:
    """Add ``queue``, the index of each row's ``source`` in the ``sources`` from ``collect_source_sizes``."""
    queue_lookup = df.sparkSession.tvf.posexplode(
        array_literal(sources, "string")
    ).toDF("queue", "listed")
    return df.join(F.broadcast(queue_lookup), F.expr("source <=> listed")).drop(
        "listed"
    )


def with_positions(
    df: DataFrame, queue_col: str, size_col: str, seed: int = 0
) -> DataFrame:
    """Order each queue by a hash of ``doc_key`` and ``copy``, and add ``position``, the total size of preceding rows.

    The hash range is split into buckets (``lane``). Running totals are computed within and then across buckets, so a
    long queue is spread over all tasks and the positions do not depend on the partitioning. The input is read twice.
    """
    bucket_bits = (_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), "doc_key", "copy")
    bucketed = df.withColumns(
        {"draw": sort_hash, "lane": F.shiftright(sort_hash, 64 - bucket_bits)}
    )
    bucket_sizes = bucketed.groupBy(queue_col, "lane").agg(
        F.sum(size_col).alias("lane_size")
    )
    bucket_start = F.sum("lane_size").over(
        Window.partitionBy(queue_col).orderBy("lane")
    ) - F.col("lane_size")
    joined = bucketed.join(
        bucket_sizes.select(queue_col, "lane", bucket_start.alias("lane_start")),
        [queue_col, "lane"],
    )
    window = Window.partitionBy(queue_col, "lane").orderBy("draw", "doc_key", "copy")
    position = (
        F.col("lane_start")
        + F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col(size_col)
    )
    return joined.select(*df.columns, position.alias("position"))

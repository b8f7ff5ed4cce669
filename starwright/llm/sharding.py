"""K-d tree sharding: shards of roughly equal byte size, each covering a compact bounding box of metadata values.

All nodes at the same depth are split together. Their weighted medians are found by iteratively refining a histogram
around the median's bin, so the texts are read once and only bin totals are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    deduplicate_by_row_key,
    full_row_key,
    text_or_empty,
    with_copy_numbers,
)
from starwright.llm.queues import with_positions
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize, materialize_with_counts

# On each axis, a row's coordinate packs its scaled value, a hash of its text, and a hash of its key and copy number.
_VALUE_BITS, _TEXT_BITS, _ID_BITS = 22, 20, 20
_NUM_BINS = 4096


def text_dimensions() -> list[Column]:
    """Return dimensions derived from the text alone: log byte length, log line count and bytes per character."""
    size = F.octet_length(text_or_empty())
    line_breaks = size - F.octet_length(F.replace(text_or_empty(), F.lit("\n")))
    return [F.log1p(size), F.log1p(line_breaks), F.try_divide(size, F.length("text"))]


def assign_shards(
    docs: DataFrame,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: Sequence[Column] | None = None,
    row_overhead: int = 8,
    copy_slack: float = 0.1,
) -> DataFrame:
    """Split the documents at weighted medians of their widest dimension, down to ``target_bytes`` or ``shards``.

    Returns, for every row, ``doc_id``, ``size`` (text bytes plus ``row_overhead``), ``text_crc32``, ``shard``,
    ``slot`` (the zero-based index within the shard, in a deterministic pseudorandom order) and ``doc_key``.

    ``dimensions`` are numeric columns and default to ``text_dimensions``. Width is relative to the whole table's
    range, and null or infinite values are treated as the minimum. Ties are broken by text and then by row, so any
    number of equal values can be split. Identical texts with identical metadata, including duplicate rows, share a
    shard unless they exceed the fraction ``copy_slack`` of a shard's size. Null text is treated as empty. Texts are
    never split, so a very long one makes its shard larger, and small inputs may leave some shards empty. Rows with a
    null or duplicate id are identified by all their columns, so pass the same columns to ``write_shards``.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("Give either target_bytes or shards, as a positive number.")
    values = [dimension.cast("double") for dimension in dimensions or text_dimensions()]
    features = docs.select(
        full_row_key(),
        (F.octet_length(text_or_empty()).cast("long") + row_overhead).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.transform(
            F.array(*values), lambda value: F.when(F.abs(value) < math.inf, value)
        ).alias("point"),
    )
    numbered = materialize(with_copy_numbers(features))
    axes = range(len(values))
    extents = [
        F.array(F.min(F.col("point")[axis]), F.max(F.col("point")[axis]))
        for axis in axes
    ]
    total_bytes, *bounds = numbered.agg(
        F.coalesce(F.sum("size"), F.lit(0)), *extents
    ).first()
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)

    # A node is identified by its first shard and its leaf count.
    point = F.array(*(_coordinate(axis, *bounds[axis]) for axis in axes))
    assigned = materialize(
        numbered.withColumns(
            {"point": point, "shard": F.lit(0), "leaves": F.lit(shards)}
        )
    )
    for _ in range((shards - 1).bit_length()):
        splits = _find_median_splits(
            assigned.filter("leaves > 1"), axes, copy_slack * total_bytes / shards
        )
        assigned = materialize(_descend(assigned, splits))

    with_slots = with_positions(
        assigned.drop("point").withColumn("rows", F.lit(1)), "shard", "rows"
    )
    return with_slots.selectExpr(
        "doc_key.doc_id", "size", "text_crc32", "shard", "position AS slot", "doc_key"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as Parquet to a new folder, one file per ``assign_shards`` shard, in slot order.

    Partition folders are named ``shard=N``, with underscores appended to ``shard`` if that column already exists.
    The write fails if an assigned row is missing from the documents.
    """
    partition_col = "shard"
    while partition_col in {column.lower() for column in docs.columns}:
        partition_col += "_"
    shard_slots = assignment.select(
        "doc_key", F.col("shard").alias(partition_col), "slot"
    )
    row_or_error = F.coalesce(
        "row",
        F.raise_error("The shards were assigned to other rows or columns than these."),
    )
    joined = lookup_join(
        shard_slots, deduplicate_by_row_key(docs), "doc_key", "left"
    ).withColumn("row", row_or_error)
    ordered = joined.repartition(partition_col).sortWithinPartitions(
        partition_col, "slot"
    )
    ordered.select(partition_col, "row.*").write.partitionBy(partition_col).parquet(
        path
    )


def _coordinate(axis: int, minimum: float | None, maximum: float | None) -> Column:
    scaled = F.try_divide(
        F.col("point")[axis] - F.lit(minimum),
        F.lit(maximum).cast("double") - F.lit(minimum),
    )
    quantized = F.coalesce(scaled * (2**_VALUE_BITS - 1), F.lit(0)).cast("long")
    text_hash = F.pmod(F.xxhash64("doc_key.content", F.lit(axis)), F.lit(2**_TEXT_BITS))
    row_hash = F.pmod(F.xxhash64("doc_key", "copy", F.lit(axis)), F.lit(2**_ID_BITS))
    return (quantized * 2**_TEXT_BITS + text_hash) * 2**_ID_BITS + row_hash


def _find_median_splits(
    assigned: DataFrame, axes: range, slack_bytes: float
) -> DataFrame:
    """Return each node's widest ``axis`` and ``cut``, the highest coordinate on it that goes to the left child.

    The search narrows a bracket of coordinates from ``low`` to ``high``. Of its total ``weight``, ``owed`` bytes
    belong to the left child.
    """
    is_single_text = F.shiftright("low", _ID_BITS) == F.shiftright("high", _ID_BITS)
    converged = (F.col("low") == F.col("high")) | (
        is_single_text & (F.col("weight") <= slack_bytes)
    )
    brackets = _widest_extents(assigned, axes)
    while True:
        brackets, num_unconverged = materialize_with_counts(
            brackets.withColumn("settled", converged), "NOT settled"
        )
        if not num_unconverged:
            return brackets.selectExpr(
                "shard", "axis", "if(2 * owed >= weight, high, low - 1) AS cut"
            )
        brackets = _narrow_brackets(assigned, brackets)


def _widest_extents(assigned: DataFrame, axes: range) -> DataFrame:
    def extent(axis: int) -> Column:
        low = F.min(F.col("point")[axis])
        high = F.max(F.col("point")[axis])
        return F.struct(
            (high - low).alias("width"),
            F.lit(axis).alias("axis"),
            low.alias("low"),
            high.alias("high"),
        )

    widest = F.array_max(F.array(*map(extent, axes)))
    nodes = assigned.groupBy("shard", "leaves").agg(
        widest.alias("widest"), F.sum("size").alias("weight")
    )
    left_weight_sql = "bigint(weight * ((leaves div 2) / leaves)) AS owed"
    return nodes.selectExpr(
        "shard", "widest.axis", "widest.low", "widest.high", "weight", left_weight_sql
    )


def _narrow_brackets(assigned: DataFrame, brackets: DataFrame) -> DataFrame:
    joined = lookup_join(
        assigned.select("shard", "point", "size"), brackets, "shard"
    ).withColumn("at", F.expr("point[axis]"))
    bin_number = F.expr(
        f"if(settled, 0, (at - low) div ((high - low) div {_NUM_BINS} + 1))"
    )
    bins = (
        joined.filter("at BETWEEN low AND high")
        .groupBy("shard", "axis", "owed", bin_number)
        .agg(
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            F.sum("size").alias("weight"),
        )
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("low")
    ) - F.col("weight")
    candidates = bins.select(
        "shard",
        "axis",
        "low",
        "high",
        "weight",
        (F.col("owed") - preceding_weight).alias("owed"),
    )
    return candidates.filter("owed >= 0 AND owed < weight")


def _descend(assigned: DataFrame, splits: DataFrame) -> DataFrame:
    is_right = F.expr("point[axis] > cut")
    left_leaves = F.expr("int(leaves div 2)")
    child_columns = {
        "shard": F.col("shard") + F.when(is_right, left_leaves).otherwise(0),
        "leaves": F.when(is_right, F.col("leaves") - left_leaves)
        .when(~is_right, left_leaves)
        .otherwise(F.col("leaves")),
    }
    return (
        lookup_join(assigned, splits, "shard", "left")
        .withColumns(child_columns)
        .drop("axis", "cut")
    )

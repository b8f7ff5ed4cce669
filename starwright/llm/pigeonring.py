"""Hamming distance search over 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Partition the bits into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, then for some
starting segment, every chain of ``n`` consecutive segments differs in at most ``n * d / (d + 1)`` bits. The chain of
one segment must match exactly, which defines the buckets; the longer chains prune the candidates within a bucket.

An oversized bucket is split recursively instead of being truncated or searched directly. The bits that still vary
in it form a new ring with smaller buckets. No match is lost, and tasks only compare within buckets of bounded size.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import runs
from starwright.llm.corpus import get_shuffle_partitions
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize, materialize_with_counts

_ROWS_PER_SLICE = 100_000


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``max_distance``.

    Only a spanning forest of each bucket is returned, so the edge count is not quadratic in cluster size.
    ``max_bucket_size`` is the size above which a bucket is split; it does not affect the connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    num_segments = max_distance + 1
    distinct, count = materialize_with_counts(
        fingerprints.select("fingerprint").distinct()
    )
    # Compute the masks once, because Spark would re-evaluate a constant lambda expression for every row.
    initial_ring = (
        distinct.sparkSession.range(1)
        .select(_build_ring_masks(F.lit(-1).cast("long"), num_segments))
        .first()[0]
    )
    pending = distinct.withColumn("ring", F.lit(initial_ring).cast("array<long>"))
    forests = []
    while True:
        bucketed = _assign_buckets(pending, num_segments)
        num_slices = max(
            math.ceil(count * num_segments / _ROWS_PER_SLICE),
            4 * get_shuffle_partitions(bucketed),
        )
        oversized, oversized_count = materialize_with_counts(
            _find_oversized_buckets(bucketed, num_segments, max_bucket_size)
        )
        if not oversized_count:
            return materialize(
                reduce(
                    DataFrame.union,
                    [
                        *forests,
                        _build_spanning_forests(bucketed, max_distance, num_slices),
                    ],
                )
            )
        joined = lookup_join(bucketed, oversized, "bucket", "left")
        forests.append(
            _build_spanning_forests(
                joined.filter("inner_ring IS NULL").drop("inner_ring"),
                max_distance,
                num_slices,
            )
        )
        to_rebucket = joined.filter("inner_ring IS NOT NULL").selectExpr(
            "fingerprint", "inner_ring AS ring"
        )
        pending, count = materialize_with_counts(to_rebucket.distinct())


def _build_ring_masks(varying_bits: Column, num_segments: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin into one mask per segment."""
    bits = F.filter(
        F.lit([*(1 << bit for bit in range(63)), -(1 << 63)]),
        lambda bit: varying_bits.bitwiseAND(bit) != 0,
    )
    return F.transform(
        F.lit(list(range(num_segments))),
        lambda segment: _union_masks(
            F.filter(bits, lambda _, index: index % num_segments == segment)
        ),
    )


def _union_masks(masks: Column) -> Column:
    return F.aggregate(
        masks, F.lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
    )


def _assign_buckets(pending: DataFrame, num_segments: int) -> DataFrame:
    """Emit each fingerprint once per ring rotation, bucketed by its first segment and any bits outside the ring."""
    rotations = [
        F.slice(F.concat("ring", "ring"), start + 1, num_segments)
        for start in range(num_segments)
    ]
    rotated = pending.select(
        "fingerprint", F.explode(F.array(*rotations)).alias("ring")
    )
    key_bits = F.col("fingerprint").bitwiseAND(
        F.bitwise_not(_union_masks(F.slice("ring", 2, num_segments)))
    )
    return rotated.withColumn("bucket", F.xxhash64("ring", key_bits))


def _find_oversized_buckets(
    bucketed: DataFrame, num_segments: int, max_bucket_size: int
) -> DataFrame:
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    buckets = bucketed.groupBy("bucket").agg(
        F.count("*").alias("size"), varying_bits.alias("varying")
    )
    oversized = buckets.filter(
        (F.col("size") > max_bucket_size) & (F.bit_count("varying") >= num_segments)
    )
    return oversized.select(
        "bucket", _build_ring_masks(F.col("varying"), num_segments).alias("inner_ring")
    )


def _build_spanning_forests(
    bucketed: DataFrame, max_distance: int, num_slices: int
) -> DataFrame:
    def search_slice(table: pa.Table) -> pa.Table:
        return _build_spanning_forest(table.sort_by("bucket"), max_distance)

    sliced = bucketed.withColumn("lane", F.pmod("bucket", F.lit(num_slices)))
    return sliced.groupBy("lane").applyInArrow(search_slice, "a long, b long")


def _build_spanning_forest(table: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = table["fingerprint"].to_numpy()
    rings = (
        table["ring"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), max_distance + 1)
    )
    starts, sizes = runs(table["bucket"].to_numpy())
    bucket_ends = np.repeat(starts + sizes, sizes)
    roots = np.arange(len(table))
    rows = np.arange(len(table))
    for offset in range(1, sizes.max()):
        rows = rows[rows + offset < bucket_ends[rows]]
        candidates = rows[
            find_viable_chains(
                fingerprints[rows] ^ fingerprints[rows + offset], rings[rows]
            )
        ]
        matches = candidates[
            _popcount(fingerprints[candidates] ^ fingerprints[candidates + offset])
            <= max_distance
        ]
        _union_components(roots, matches, matches + offset)
    leaves = np.flatnonzero(roots != np.arange(len(table)))
    return pa.table({"a": fingerprints[leaves], "b": fingerprints[roots[leaves]]})


def find_viable_chains(diff_bits: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """Return the indexes of pairs whose chains shorter than the full ring are all within their distance thresholds.

    ``diff_bits`` holds the XOR of each pair. The first segment of each pair's ring is assumed to match.
    """
    num_segments = rings.shape[1]
    pairs = np.arange(len(diff_bits))
    distances = np.zeros(len(diff_bits), np.uint8)
    for length in range(2, num_segments):
        distances += _popcount(diff_bits[pairs] & rings[pairs, length - 1])
        is_viable = distances <= length * (num_segments - 1) // num_segments
        pairs = pairs[is_viable]
        distances = distances[is_viable]
    return pairs


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]

"""Tests of k-d tree sharding against a recursive-sort reference, and of shard balance with ties and duplicates."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starwright.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    Doc,
    make_documents_df,
    make_key_collision_documents,
    make_edge_case_documents,
)


def brute_force(points, first_shard, num_shards, spans):
    """Map each document id to its shard, given (id, size, coordinates) tuples."""
    if num_shards == 1:
        return {doc_id: first_shard for doc_id, _, _ in points}
    widths = [
        (max(axis) - min(axis)) / span
        for axis, span in zip(zip(*(coords for _, _, coords in points)), spans)
    ]
    split_axis = max(range(len(spans)), key=lambda axis: (widths[axis], axis))
    points = sorted(points, key=lambda point: point[2][split_axis])
    prefix_sums = [0, *accumulate(size for _, size, _ in points)]
    num_left = num_shards // 2
    split = min(
        range(len(prefix_sums)),
        key=lambda i: (
            abs(prefix_sums[i] - prefix_sums[-1] * num_left // num_shards),
            -i,
        ),
    )
    return brute_force(points[:split], first_shard, num_left, spans) | brute_force(
        points[split:], first_shard + num_left, num_shards - num_left, spans
    )


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_match_weighted_median_splits(spark):
    rng = Random(1)
    coordinates = zip(
        rng.sample(range(10_000), 400), (y * y for y in rng.sample(range(1000), 400))
    )
    points = [
        (doc_id, rng.randint(8, 300), coords)
        for doc_id, coords in enumerate(coordinates)
    ]
    rows = [(doc_id, "x" * (size - 8), *coords) for doc_id, size, coords in points]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, x int, y int")
    total_bytes = sum(size for _, size, _ in points)
    assignment_df = assign_shards(
        docs_df, target_bytes=total_bytes // 5 + 1, dimensions=[F.col("x"), F.col("y")]
    )
    spans = [
        max(axis) - min(axis) for axis in zip(*(coords for _, _, coords in points))
    ]
    assert {row.doc_id: row.shard for row in assignment_df.collect()} == brute_force(
        points, 0, 5, spans
    )


def test_splits_hot_key_and_colocates_small_groups(spark, nothing_is_small):
    docs = [
        Doc(doc_id, "hot " * 5 if doc_id % 3 == 0 else f"{doc_id % 600:020}")
        for doc_id in range(3000)
    ]
    assignments = assign_shards(make_documents_df(spark, docs), shards=4).collect()
    assert all(
        sum(row.size for row in shard_rows) == pytest.approx(21_000, rel=0.01)
        for shard_rows in group_by_shard(assignments).values()
    )
    shards_per_text = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert [
        checksum for checksum, num_shards in shards_per_text.items() if num_shards > 1
    ] == [crc32(b"hot " * 5)]


def test_duplicate_rows_do_not_skew_shards(spark, tmp_path, nothing_is_small):
    docs_df = make_documents_df(
        spark,
        [
            *[Doc(None, "same")] * 1500,
            *(Doc(doc_id, f"{doc_id:04}") for doc_id in range(500)),
        ],
    )
    write_shards(docs_df, assign_shards(docs_df, shards=4), str(tmp_path / "shards"))
    assert [
        len(pq.read_table(tmp_path / f"shards/shard_={shard}")) for shard in range(4)
    ] == [500] * 4


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    dimensions = [F.length("text"), F.col("doc_id"), F.lit(None), F.lit(float("nan"))]
    assignment_df = assign_shards(docs_df, shards=3, dimensions=dimensions)
    assignments = assignment_df.collect()
    encoded_docs = [
        (doc.doc_id, (doc.text or "").encode()) for doc in make_edge_case_documents()
    ]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded_docs
    )

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written = {
        shard: pq.read_table(tmp_path / f"shards/shard_={shard}").to_pylist()
        for shard in group_by_shard(assignments)
    }
    for shard, shard_rows in group_by_shard(assignments).items():
        assert [row["doc_id"] for row in written[shard]] == [
            row.doc_id for row in shard_rows
        ]
    assert Counter(
        tuple(row.values()) for rows in written.values() for row in rows
    ) == Counter(docs_df.collect())


def test_rows_with_same_id_and_text_preserve_other_columns(spark, tmp_path):
    docs_df = make_documents_df(spark, make_key_collision_documents())
    assignment_df = assign_shards(docs_df, shards=1)
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    assert Counter(
        spark.read.parquet(str(tmp_path / "shards/shard_=0")).collect()
    ) == Counter(docs_df.collect())
    with pytest.raises(SparkRuntimeException, match="other rows or columns"):
        write_shards(docs_df.drop("lang"), assignment_df, str(tmp_path / "others"))


def test_empty_input_returns_no_rows_and_requires_shard_count_or_size(spark):
    assert assign_shards(make_documents_df(spark, []), shards=2).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []))

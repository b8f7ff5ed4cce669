"""Tests for row keys, row selection by key and duplicate numbering."""

from collections import Counter

from pyspark.sql import functions as F

from starwright.llm import corpus
from tests.llm.support import Doc, make_documents_df, make_key_collision_documents
from tests.support.compare import values


def test_full_row_key_includes_columns_of_any_type(spark):
    extra_columns = [
        "map('a', id % 2) AS `a.b`",
        "timestamp_micros(id % 3) AS seen",
        "array(binary(string(id % 5))) AS raw",
    ]
    docs_df = spark.range(60).selectExpr(
        "1 AS doc_id", "'same' AS text", *extra_columns
    )
    assert (
        list(values(docs_df.select(corpus.full_row_key()), "doc_key").values())
        == [2] * 30
    )


def test_select_rows_by_key_is_independent_of_row_order(spark):
    input_dfs = (
        make_documents_df(spark, rows, 1)
        for rows in (
            make_key_collision_documents(),
            make_key_collision_documents()[::-1],
        )
    )
    first, second = (
        values(corpus.select_rows_by_key(df, df.select(corpus.doc_key())), *Doc._fields)
        for df in input_dfs
    )
    assert first == second and first.total() == 3


def test_duplicate_rows_are_numbered_from_zero_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(corpus, "COPIES_PER_SLICE", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = Counter(
        {Doc(None, None): 995, Doc(1, "a"): 10, Doc(1, "b"): 11, Doc(2, "a"): 1}
    )
    numbered_df = corpus.with_copy_numbers(
        make_documents_df(spark, counts.elements()).select("doc_id", "text")
    )
    expected = Counter(
        (doc.doc_id, doc.text, copy_number)
        for doc, count in counts.items()
        for copy_number in range(count)
    )
    assert values(numbered_df, "doc_id", "text", "copy") == expected
    assert (
        max(
            values(
                numbered_df.withColumn("task", F.spark_partition_id()), "task"
            ).values()
        )
        < 300
    )

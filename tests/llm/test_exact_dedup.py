"""Tests for exact deduplication against a pure Python reference that groups by text."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from starwright.llm import queries
from starwright.llm.exact_dedup import (
    drop_exact_duplicates,
    hash128,
    mark_exact_duplicates,
)
from tests.llm.support import (
    Doc,
    assert_rows_unchanged,
    make_documents_df,
    make_key_collision_documents,
    make_edge_case_documents,
)
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    values,
)

DOCS = [
    *make_edge_case_documents(),
    *(Doc(doc_id, "the hot text") for doc_id in range(100, 700)),
    *(
        Doc(doc_id, text)
        for doc_id, text in enumerate(["abc", "abd", "abc", "ABC", "abc ", "é", "é"])
    ),
]


def brute_force(docs, choose):
    expected = Counter()
    for doc in docs:
        group_ids = [
            other.doc_id for other in docs if (other.text or "") == (doc.text or "")
        ]
        keep_id = choose(
            (doc_id for doc_id in group_ids if doc_id is not None), default=None
        )
        expected[doc.doc_id, keep_id, len(group_ids), doc.doc_id == keep_id] += 1
    return expected


parametrize_keep_policy = pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [
        ("smallest", min, hash128),
        ("largest", max, hash128),
        ("smallest", min, F.octet_length),
    ],
    ids=["smallest", "largest", "colliding hashes"],
)


@parametrize_keep_policy
def test_mark_duplicates_matches_reference(
    spark, nothing_is_small, keep, choose, content_hash
):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, DOCS), keep, content_hash
    )
    assert values(marked_df, "doc_id", "keep_id", "group_size", "kept") == brute_force(
        DOCS, choose
    )


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs_df = make_documents_df(spark, DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert_rows_unchanged(deduped_df, docs_df)
    assert Counter(row.text or "" for row in deduped_df.collect()) == Counter(
        {doc.text or "" for doc in DOCS}
    )
    assert deduped_df.filter("text = 'the hot text'").first().doc_id == 100


@parametrize_keep_policy
def test_drop_duplicates_retains_rows_marked_as_kept(spark, keep, choose, content_hash):
    expected = Counter(
        doc_id for doc_id, _, _, is_kept in brute_force(DOCS, choose) if is_kept
    )
    assert (
        values(
            drop_exact_duplicates(make_documents_df(spark, DOCS), keep, content_hash),
            "doc_id",
        )
        == expected
    )


def test_drop_duplicates_is_independent_of_row_order(spark):
    first_df, second_df = (
        drop_exact_duplicates(make_documents_df(spark, rows, 1))
        for rows in (
            make_key_collision_documents(),
            make_key_collision_documents()[::-1],
        )
    )
    assert values(first_df, *Doc._fields) == values(second_df, *Doc._fields)
    assert values(
        drop_exact_duplicates(make_documents_df(spark, [Doc(2, ""), Doc(1, None)])),
        "doc_id",
        "text",
    ) == {(1, None): 1}


def test_drop_duplicates_scans_and_shuffles_once(spark, sample):
    plan = get_physical_plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert (
        plan.count(") Scan parquet") == plan.count(") Exchange") == 1
        and "partial_min_by" in plan
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_exact_dedup_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.EXACT_DEDUP_SQL).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(queries.exact_dedup(spark, sample)), expected)

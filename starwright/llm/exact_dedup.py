"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import (
    doc_id,
    doc_key,
    metadata,
    metadata_hash,
    text_or_empty,
)
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize, materialize_with_counts

KeepStrategy = Literal["smallest", "largest"]


def hash128(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: Callable[[Column], Column] = hash128,
) -> DataFrame:
    """Mark each row with the id to keep among rows with identical text: either the smallest or the largest.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``doc_key``. Texts of any length
    are compared without normalization, and null equals the empty string. Hash collisions do not merge distinct texts.
    A null id is kept only if its group has no non-null id. Repeated rows are all counted and get the same result.

    Groups are counted with partial aggregation, and large groups are salted when the result is joined back.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    group_aggs = [agg_func("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    texts_df = docs.select(doc_id(), doc_key(), text_or_empty()).withColumns(
        {"digest": content_hash(F.col("text")), "text_sha256": F.sha2("text", 256)}
    )
    hashes_df = materialize(texts_df.drop("text"))
    groups_df = materialize(hashes_df.groupBy("digest").agg(*group_aggs))

    duplicate_hashes_df = materialize(
        groups_df.filter("group_size > 1").select("digest")
    )
    distinct_texts_df = lookup_join(
        texts_df.select("digest", "text"),
        duplicate_hashes_df,
        "digest",
        "left_semi",
        profile=hashes_df,
    ).distinct()
    collisions_df, collision_count = materialize_with_counts(
        distinct_texts_df.groupBy("digest").count().filter("count > 1").select("digest")
    )

    if collision_count:
        colliding_docs_df = lookup_join(
            texts_df, collisions_df, "digest", "left_semi", profile=hashes_df
        )
        regrouped_df = lookup_join(
            colliding_docs_df,
            colliding_docs_df.groupBy("digest", "text").agg(*group_aggs),
            ["digest", "text"],
        )
        collision_free_df = lookup_join(
            hashes_df, groups_df.join(collisions_df, "digest", "left_anti"), "digest"
        )
        marked_df = collision_free_df.unionByName(regrouped_df.drop("text"))
    else:
        marked_df = lookup_join(hashes_df, groups_df, "digest")
    return marked_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: Callable[[Column], Column] = hash128,
) -> DataFrame:
    """Return one full row per distinct text, selected by the same rule as ``mark_exact_duplicates``.

    Ties on id are broken deterministically. The input is scanned and shuffled once: rows are sorted by hash, so
    bytes are compared only within a group, and partial aggregation emits one row per text from each task.
    """
    id_sort_key = {"smallest": doc_id(), "largest": F.bitwise_not(doc_id())}[keep]
    rank = F.struct(doc_id().isNull(), id_sort_key, metadata_hash()).alias("rank")
    hashed_df = docs.select(
        content_hash(text_or_empty()).alias("digest"),
        text_or_empty(),
        rank,
        metadata().alias("row"),
    )
    deduped_df = hashed_df.groupBy("digest", "text").agg(
        F.min_by("row", "rank").alias("row")
    )
    return deduped_df.select(
        F.col("row").withField("text", F.concat("row.text", "text")).alias("row")
    ).select("row.*")

"""Helpers shared by all operators for reading, keying and tokenizing documents."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

COPIES_PER_SLICE = 2**14

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def documents_path(folder: str) -> str:
    """Return the path of the documents table in ``folder``."""
    return f"{folder}/documents.parquet"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return spark.read.parquet(documents_path(folder))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def metadata() -> Column:
    """Pack all columns into a struct, replacing non-null text with the empty string."""
    return F.struct("*").withField("text", F.when(F.isnotnull("text"), ""))


def metadata_hash() -> Column:
    """Hash a row's ``metadata``, regardless of its column types."""
    return F.xxhash64(F.to_json(metadata(), _LOSSLESS_JSON_OPTIONS))


def doc_key() -> Column:
    """Build a join key from the id and text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("content")).alias(
        "doc_key"
    )


def full_row_key() -> Column:
    """Extend ``doc_key`` with the metadata hash, so that rows share a key only if all their columns match."""
    return doc_key().withField("metadata", metadata_hash()).alias("doc_key")


def deduplicate_by_row_key(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``full_row_key``, nesting the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(full_row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["doc_key"]
    )


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row per ``doc_key`` in ``keys_df``, breaking ties by lowest ``metadata_hash``."""
    keyed_df = docs.select(
        doc_key(), metadata_hash().alias("rank"), F.struct("*").alias("row")
    )
    deduped_df = keyed_df.groupBy("doc_key").agg(F.min_by("row", "rank").alias("row"))
    return deduped_df.join(
        keys_df.select("doc_key").distinct(), "doc_key", "left_semi"
    ).select("row.*")


def with_copy_numbers(rows: DataFrame) -> DataFrame:
    """Number duplicate rows from 0 in a ``copy`` column, giving a partitioning salt that is stable across task retries.

    Duplicates are counted with partial aggregation and then regenerated in slices, so that no single task
    processes every copy of a heavily duplicated row.
    """
    slice_starts = F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_SLICE}L))")
    slices_df = (
        rows.groupBy(rows.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("first_copy", slice_starts)
    )
    copy_numbers = F.expr(
        f"explode(sequence(first_copy, least(first_copy + {COPIES_PER_SLICE}, copies) - 1))"
    )
    return slices_df.repartition(*slices_df.columns).select(
        *rows.columns, copy_numbers.alias("copy")
    )


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array from a single literal, which keeps the query plan small regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

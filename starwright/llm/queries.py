"""The operators with their production settings, applied to a folder's ``documents.parquet``, as compact reports."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.corpus import read_documents
from starwright.llm.exact_dedup import mark_exact_duplicates
from starwright.llm.language import identify_languages, train_language_model
from starwright.llm.lm_scoring import score_documents, train_ngram_model
from starwright.llm.mixing import Mixture, mix_sources
from starwright.llm.packing import pack_documents
from starwright.llm.queues import collect_source_sizes
from starwright.llm.repeats import remove_duplicate_substrings
from starwright.llm.sharding import assign_shards
from starwright.llm.simhash import mark_near_duplicates

SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Reference implementation of ``exact_dedup`` in DuckDB SQL, for tests.
EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def build_production_mixture(docs: DataFrame) -> Mixture:
    """Sample 150% of the words, with at most two epochs per source. Weights cycle through 5, 2, 1 in source order."""
    sources = collect_source_sizes(
        docs.select(F.col("source").cast("string"), F.lit(1).alias("size"))
    )
    return mix_sources(
        docs, dict(zip(sources, cycle(SOURCE_WEIGHTS))), share=1.5, max_epochs=2
    )


def pack_production_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack 2,048-token sequences using the 50k byte-level BPE in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocab_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chunks = pack_documents(docs, str(vocab_path), end_id=1, window=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "position",
    ]
    return chunks.select(*columns, "ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count, its source's word count and target, and how many of its words are sampled."""
    return build_production_mixture(
        read_documents(spark, folder).select("doc_id", "text", "source")
    ).usage()


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is kept: the one with the largest id."""
    return mark_exact_duplicates(read_documents(spark, folder), keep="largest").drop(
        "doc_key"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's training sequence, its offset in that sequence, and a checksum of its token ids."""
    return pack_production_documents(read_documents(spark, folder)).drop("ids")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    marked = mark_near_duplicates(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return marked.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics on removing substrings of 50 bytes or more that occur in earlier documents."""
    return remove_duplicate_substrings(
        read_documents(spark, folder), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def kd_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot across 24 shards of roughly equal byte size.

    Adding a shard to a byte-balanced layout requires a full reassignment, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_documents(spark, folder).select("doc_id", "text"),
        shards=24,
        row_overhead=8,
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language. A quarter of the documents are held out from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under unigram and bigram models trained on 80% of the corpus."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(1, of=5)
    model = train_ngram_model(docs.filter(~held_out), order=2)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document's id hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

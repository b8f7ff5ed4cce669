"""SimHash near-duplicate detection: documents within a small Hamming distance form one connected component."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import doc_id, doc_key, select_rows_by_key
from starwright.llm.pigeonring import find_near_duplicate_edges
from starwright.operators.graphs import connected_components
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

SEED = 42

_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the text's SimHash fingerprint as a long: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is one shingle. Ties give a zero bit, so null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(fingerprints, "long")(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Label each row with the smallest id in its connected component, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``doc_key``. One document per component is
    kept: the one with the smallest id, with ties broken by the lowest text hash. Null and blank texts are matched
    like any others. Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Duplicate rows get the same result.

    Only distinct fingerprints are searched, so a group of exact duplicates costs the same as one document.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(doc_id(), doc_key(), fingerprint))
    components = connected_components(
        find_near_duplicate_edges(fingerprinted, max_distance, bucket_limit)
    )
    joined = lookup_join(
        fingerprinted,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_key)).doc_key AS leader")
    )
    return lookup_join(members, representatives, "component").selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_key = leader AS kept",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per component, as selected by ``mark_near_duplicates``, with all its columns."""
    return select_rows_by_key(
        docs, mark_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )

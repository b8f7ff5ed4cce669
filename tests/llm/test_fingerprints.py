"""Tests for quartile digests and digest distances against byte-by-byte reference implementations."""

import math
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from starwright.llm import fingerprints
from starwright.llm.fingerprints import (
    digest_distance,
    text_digest,
    fingerprint_documents,
    digest_similarity,
)
from tests.llm.support import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import values


def reference_digest(text):
    data = (text or "").encode()
    padded, counts = b"\xff" * 4 + data, [0] * 128
    for window, frequency in Counter(
        padded[i : i + 5] for i in range(len(data))
    ).items():
        for mask, factor in zip(
            fingerprints.TRIPLET_MASKS, fingerprints.TRIPLET_FACTORS
        ):
            counts[
                ((int.from_bytes(window, "big") & mask) * factor % 2**64) >> 57
            ] += frequency
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    q1_ratio, q2_ratio = (
        15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]
    )
    return f"{int(math.log(1 + len(data), 1.1)):02x}{q1_ratio:x}{q2_ratio:x}{body:064x}"


def reference_distance(left, right):
    bucket_codes = (
        [int(digest[4:], 16) >> shift & 3 for shift in range(0, 256, 2)]
        for digest in (left, right)
    )
    total = sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(*bucket_codes))
    for field in (slice(0, 2), slice(2, 3), slice(3, 4)):
        diff = abs(int(left[field], 16) - int(right[field], 16))
        total += diff if diff <= 1 else 12 * (diff - 1)
    return min(total, 300)


def test_fingerprints_match_full_text_reference_digests(spark):
    docs = [
        *make_edge_case_documents(),
        Doc(1, "a" * 500),
        *(Doc(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(2, 30)),
    ]
    fingerprints_df = fingerprint_documents(make_documents_df(spark, docs))
    assert values(fingerprints_df, "doc_id", "fingerprint") == Counter(
        (doc.doc_id, reference_digest(doc.text)) for doc in docs
    )
    assert reference_digest(None) == "0" * 68


def test_distance_is_bounded_and_propagates_nulls(spark):
    digests = [
        reference_digest(generate_text(seed, num_words))
        for seed, num_words in product((1, 2), (0, 5, 200, 220, 300, 5000))
    ]
    pairs_df = spark.createDataFrame(
        [*product(digests, digests), (None, digests[0])], "a string, b string"
    )
    for a, b, distance in pairs_df.select(
        "a", "b", digest_distance(F.col("a"), F.col("b"))
    ).collect():
        assert distance == (a and reference_distance(a, b))


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(1, 800)
    replacement = generate_text(2, 800, "the an er on ing st re")
    edits = [
        (edit_size, text[: len(text) - edit_size] + replacement[:edit_size])
        for edit_size in (0, 100, 1500, len(text))
    ]
    edited_df = spark.createDataFrame(edits, "cut int, edited string").orderBy("cut")
    scores = [
        row[0]
        for row in edited_df.select(
            digest_similarity(text_digest(F.lit(text)), text_digest(F.col("edited")))
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0


def test_empty_input(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []

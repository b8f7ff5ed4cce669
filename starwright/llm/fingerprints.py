"""TLSH-style locality-sensitive hashing: similar texts get similar digests (Oliver, Cheng and Chen, 2013).

A digest is 68 hex digits: two for the log-scaled text length, one each for the ratios of the first and second
quartiles of the bucket counts to the third, and two bits per bucket for the quartile that its count falls into.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import to_byte_buffer, mix64, iter_byte_ngrams
from starwright.llm.corpus import doc_id

NUM_BUCKETS = 128
WINDOW_SIZE = 5

# A triplet is the window's last byte plus any two earlier bytes. Each has a selection mask and a hash multiplier.
TRIPLET_MASKS = [
    0xFF | 0xFF << 8 * i | 0xFF << 8 * j
    for i, j in combinations(range(1, WINDOW_SIZE), 2)
]
TRIPLET_FACTORS = (mix64(np.arange(len(TRIPLET_MASKS))) | 1).tolist()

# Distance at which similarity reaches 0. Unrelated texts of equal length have a distance of about 200.
MAX_DIGEST_DISTANCE = 300

_LENGTH_STEP = 1.1
_HEADER_PENALTY = 12
_LOW_BITS_MASK = 0x55555555


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null ids and duplicates, without a shuffle."""
    return docs.select(doc_id(), text_digest(F.col("text")).alias("fingerprint"))


def text_digest(text: Column) -> Column:
    """Compute the digest of a whole text of any length. Null is treated as empty and yields all zeros.

    A bucket count equal to a quartile boundary is assigned to the lower quartile.
    """
    return F.arrow_udf(_compute_digests, "string")(text)


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between digests, from 0 (identical) to ``MAX_DIGEST_DISTANCE``; null if either is null."""
    word_distances = F.zip_with(
        _parse_digest_body(left), _parse_digest_body(right), _quartile_distance
    )
    total = F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)
    for start, num_digits in ((1, 2), (3, 1), (4, 1)):
        diff = F.abs(
            _parse_hex(left, start, num_digits) - _parse_hex(right, start, num_digits)
        )
        total += F.when(diff <= 1, diff).otherwise((diff - 1) * _HEADER_PENALTY)
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(total, F.lit(MAX_DIGEST_DISTANCE))
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Convert ``digest_distance`` to a similarity score from 0 (unrelated) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.int64)
    for row_indices, windows in iter_byte_ngrams(data, offsets, WINDOW_SIZE):
        chunk_counts = counts[row_indices[0] : row_indices[-1] + 1].reshape(-1)
        row_offsets = (row_indices - row_indices[0]) * NUM_BUCKETS
        for mask, factor in zip(TRIPLET_MASKS, TRIPLET_FACTORS):
            buckets = (windows & mask) * factor // (2**64 // NUM_BUCKETS)
            chunk_counts += np.bincount(
                row_offsets + buckets.view(np.int64), minlength=len(chunk_counts)
            )
    return counts


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[
        :, [NUM_BUCKETS * q // 4 - 1 for q in (1, 2, 3)]
    ]
    quartile_codes = (counts[:, :, None] > quartiles[:, None, :]).sum(
        axis=2, dtype=np.uint8
    )
    body = quartile_codes.reshape(len(counts), NUM_BUCKETS // 4, 4) @ np.array(
        [64, 16, 4, 1], np.uint8
    )
    quartile_ratios = (
        15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    ) @ np.array([16, 1])
    log_length = np.log1p(np.diff(offsets)) // np.log(_LENGTH_STEP)
    digests = np.column_stack([log_length, quartile_ratios, body]).astype(np.uint8)
    return pa.array([row.tobytes().hex() for row in digests], pa.string())


def _parse_hex(hex_digits: Column, start: int, num_digits: int) -> Column:
    return F.conv(F.substring(hex_digits, start, num_digits), 16, 10).cast("long")


def _parse_digest_body(hex_digits: Column) -> Column:
    return F.array(
        *(
            _parse_hex(hex_digits, start, 8)
            for start in range(5, 5 + NUM_BUCKETS // 2, 8)
        )
    )


def _quartile_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 packed buckets: 1 per quartile boundary crossed, plus 3 if all three are crossed."""
    q1_diff, q2_diff, q3_diff = (
        a.bitwiseXOR(b) for a, b in zip(_above_quartiles(left), _above_quartiles(right))
    )
    return (
        F.bit_count(q1_diff)
        + F.bit_count(q2_diff)
        + F.bit_count(q3_diff)
        + 3 * F.bit_count(q1_diff.bitwiseAND(q3_diff))
    )


def _above_quartiles(codes: Column) -> tuple[Column, Column, Column]:
    low = codes.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftright(codes, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high), high, low.bitwiseAND(high)

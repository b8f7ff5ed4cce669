"""Tests of the report queries with production settings, on a synthetic corpus small enough to verify by hand."""

from hashlib import sha256
from math import log10
from struct import pack
from zlib import crc32

import pytest
import xxhash

from starwright.llm import queries
from tests.llm.support import Doc, make_documents_df

PASSAGE = "é" * 25
DOCS = [
    Doc(1, f"{PASSAGE} one", "b"),
    Doc(2, f"two {PASSAGE}! x y z z z z z z z z", "B"),
    Doc(3, "Hello world", None),
    Doc(4, None, "é"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, DOCS).write.parquet(str(path / "documents.parquet"))
    return str(path)


def collect_by_id(report_df):
    return {row[0]: row[1:] for row in report_df.collect()}


def test_source_mix_assigns_weights_in_code_point_order(spark, folder):
    # Of the 24-word budget, the two small sources are capped at 4 each, leaving 16 for the large one.
    assert collect_by_id(queries.source_mix(spark, folder)) == {
        1: (2, 2, 4.0, 4, "b"),
        2: (12, 12, 16.0, 16, "B"),
        3: (2, 2, 4.0, 4, None),
        4: (0, 0, 0.0, 0, "é"),
    }


def test_packed_chunks_include_token_id_checksum(spark, folder):
    chunks = collect_by_id(queries.sequence_packing(spark, folder))
    assert chunks[3][:5] == (0, 3, crc32(pack("<3I", 15496, 995, 1)), 3, 0)
    assert chunks[4][:5] == (0, 1, crc32(pack("<I", 1)), 1, 0)


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    marked = collect_by_id(queries.simhash_dedup(spark, folder))
    assert marked[3] == (xxhash.xxh64(b"hello world", seed=42).hexdigest(), 3, True)
    assert marked[4] == ("0" * 16, 4, True)


def test_suffix_dedup_removes_fifty_byte_duplicate(spark, folder):
    deduplicated = collect_by_id(queries.suffix_dedup(spark, folder))
    assert deduplicated[1][:3] == (54, 0, 0)
    assert deduplicated[2] == (
        75,
        50,
        1,
        sha256(DOCS[1].text.replace(PASSAGE, "").encode()).hexdigest(),
    )


def test_held_out_document_is_excluded_from_training(spark, folder):
    held_out, tokens, known_tokens, train_tokens, base_score, _ = collect_by_id(
        queries.ngram_scores(spark, folder)
    )[3]
    assert (held_out, tokens, known_tokens, train_tokens) == (True, 3, 1, 17)
    # Two out-of-vocabulary words plus the end token, which occurs once in each of the three training documents.
    assert base_score == pytest.approx(2 * log10(0.5 / 21.5) + log10(3.5 / 21.5))


def test_sample_corpus_shards_are_balanced(spark, large_sample):
    sizes = dict(
        queries.kd_sharding(spark, large_sample).groupBy("shard").sum("size").collect()
    )
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )

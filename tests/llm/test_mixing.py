"""Tests for source mixing: targets against hand-computed values, and blocks against their source documents."""

from collections import Counter

import numpy as np
import pytest

from starwright.llm.mixing import mix_sources, permute, allocate_targets
from tests.llm.support import (
    Doc,
    assert_rows_unchanged,
    make_documents_df,
    make_key_collision_documents,
    make_edge_case_documents,
    split_words,
)
from tests.support.compare import values

# Each word encodes its document id and its position in that document.
DOCS = [
    Doc(
        doc_id,
        " ".join(f"{doc_id}:{position}" for position in range(doc_id % 37)),
        source,
    )
    for doc_id, source in enumerate(["web"] * 600 + ["books"] * 200 + [None] * 40)
]
WEIGHTS = {"web": 1, "books": 1, None: 2}
SETTINGS = {"block_words": 10, "shard_blocks": 200}


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(make_documents_df(spark, DOCS), WEIGHTS, **SETTINGS)


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    sizes = {"a": 10, "b": 30, "c": 500, "empty": 0, "unweighted": 99}
    targets = allocate_targets(sizes, {"a": 5, "b": 2, "c": 1, "empty": 1}, 200, 2)
    assert targets == {"a": 20, "b": 60, "c": 120, "empty": 0, "unweighted": 0}


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_each_key_selects_a_permutation(count):
    indexes = np.arange(count)
    counts = np.full(count, count)
    first, second = (
        permute(indexes, counts, np.full(count, key, np.uint64)) for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 16 or list(first) != list(second)


def test_sources_meet_targets_and_repeat_only_after_full_epoch(mixture):
    usage = mixture.usage().collect()
    for source in WEIGHTS:
        source_rows = [row for row in usage if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        full_epochs = int(source_rows[0].target // source_rows[0].source_size)
        assert full_epochs == {"web": 0, "books": 1, None: 2}[source]
        assert all(
            full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
            for row in source_rows
        )


def test_block_contents_match_reported_usage(mixture):
    blocks = mixture.blocks().collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 200) for i in range(len(blocks))
    ]
    assert sum(len(block.words) != 10 for block in blocks) <= 5
    sampled_word_counts = Counter()
    for block in blocks:
        words = [tuple(map(int, word.split(":"))) for word in block.words]
        assert {DOCS[doc_id].source for doc_id, _ in words} == {block.source}
        assert all(
            position == 0 or (doc_id, position - 1) == previous
            for previous, (doc_id, position) in zip(words, words[1:])
        )
        sampled_word_counts.update(doc_id for doc_id, _ in words)
    assert sampled_word_counts == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )

    web_blocks_per_shard = [
        sum(block.source == "web" for block in blocks if block.shard == shard)
        for shard in range(7)
    ]
    assert len(set(web_blocks_per_shard)) > 1 and all(
        55 < count < 125 for count in web_blocks_per_shard
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mixture, configure
):
    configure("spark.sql.shuffle.partitions", "3")
    columns = ("doc_id", "start", "length", "shard", "slot", "offset")
    same_seed, different_seed = (
        mix_sources(
            make_documents_df(spark, DOCS[::-1], 5), WEIGHTS, seed=seed, **SETTINGS
        )
        for seed in (0, 1)
    )
    assert (
        values(mixture.pieces, *columns)
        == values(same_seed.pieces, *columns)
        != values(different_seed.pieces, *columns)
    )


def test_edge_case_rows(spark, nothing_is_small):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    upsampled = mix_sources(docs_df, {"web": 1, "books": 1, None: 1}, share=9)
    sizes = [
        (doc.doc_id, len(split_words(doc.text)), doc.source != "")
        for doc in make_edge_case_documents()
    ]
    expected = Counter(
        (doc_id, size, 2 * size * has_weight) for doc_id, size, has_weight in sizes
    )
    assert values(upsampled.usage(), "doc_id", "size", "taken") == expected
    assert_rows_unchanged(upsampled.documents(), docs_df)
    sampled_ids = [doc_id for doc_id, size, has_weight in sizes if size and has_weight]
    assert values(upsampled.documents(), "doc_id") == Counter(sampled_ids * 2)


def test_rows_with_same_id_and_text_preserve_other_columns(spark):
    single_epoch = mix_sources(
        make_documents_df(spark, make_key_collision_documents()),
        {doc.source: 1 for doc in make_key_collision_documents()},
        max_epochs=1,
    )
    assert values(single_epoch.documents(), *Doc._fields) == Counter(
        doc for doc in make_key_collision_documents() if doc.text
    )


def test_empty_input(spark):
    empty_mixture = mix_sources(make_documents_df(spark, []), WEIGHTS)
    assert (
        empty_mixture.usage().collect()
        == empty_mixture.blocks().collect()
        == empty_mixture.documents().collect()
        == []
    )

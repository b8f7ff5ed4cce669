"""Tests for the Elias-Fano trie and n-gram scores against references built on sorted lists and dictionaries."""

import math
from bisect import bisect_left
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from starwright.llm import ngram_trie, parcels
from starwright.llm.elias_fano import EliasFano
from starwright.llm.lm_scoring import (
    QUANTIZATION_STEP,
    load_ngram_model,
    score_documents,
    train_ngram_model,
)
from starwright.llm.ngram_trie import TrieLevel
from tests.llm.support import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import values
from tests.support.stages import collect_stage_metrics

NUMBERS = st.lists(st.integers(0, 300)) | st.lists(st.integers(0, 2**62))
TRAINING_DOCS = [
    *make_edge_case_documents(),
    *(
        Doc(doc_id, generate_text(doc_id, 300).replace(" ", " THE "))
        for doc_id in range(30)
    ),
]
SCORING_DOCS = [
    *make_edge_case_documents(),
    *(
        Doc(doc_id, generate_text(doc_id, 40, "ka to mi the new"))
        for doc_id in range(50, 70)
    ),
]


def extract_ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = (None, *(text or "").encode().lower().split(), None)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def quantize(probability):
    return 10 ** (
        round(math.log10(probability) / QUANTIZATION_STEP) * QUANTIZATION_STEP
    )


def brute_force(model):
    counts = Counter(
        ngram
        for doc in TRAINING_DOCS
        for ngrams in extract_ngrams(doc.text, model.order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    assert (model.tokens, model.vocabulary) == (
        sum(unigram_counts),
        len(unigram_counts),
    )
    for doc in SCORING_DOCS:
        token_ngrams, base_score, score = (
            extract_ngrams(doc.text, model.order),
            0.0,
            0.0,
        )
        for unigram, *higher_order_ngrams in token_ngrams:
            probability = (counts[unigram] + 0.5) / (
                model.tokens + 0.5 * (model.vocabulary + 1)
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                interpolation_weight = (
                    (1 - model.background)
                    * counts[ngram[:-1]]
                    / (counts[ngram[:-1]] + model.prior)
                )
                if counts[ngram]:
                    mle_probability = counts[ngram] / counts[ngram[:-1]]
                    probability = quantize(
                        interpolation_weight * mle_probability
                        + (1 - interpolation_weight) * quantize(probability)
                    )
                else:
                    probability *= 1 - interpolation_weight
            score += math.log10(probability)
        yield doc.doc_id, len(token_ngrams), sum(
            counts[ngrams[0]] > 0 for ngrams in token_ngrams
        ), base_score, score


@settings(database=None, deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trip_and_successor_search(stored_values, extra_values):
    stored_values, search_values = sorted(stored_values), stored_values + extra_values
    sequence = EliasFano.of(np.array(stored_values, np.int64))
    assert sequence[np.arange(len(sequence))].tolist() == stored_values
    positions, is_exact = sequence.successor(np.array(search_values, np.int64))
    assert positions.tolist() == [
        bisect_left(stored_values, value) for value in search_values
    ]
    assert is_exact.tolist() == [value in stored_values for value in search_values]


def test_trie_level_is_compact_and_searchable_when_memory_mapped(tmp_path):
    keys = np.unique(np.random.default_rng(0).integers(1000, 900_000, 50_000))
    path = tmp_path / "level.arrow"
    TrieLevel.of(*np.divmod(keys, 1000), keys % 3, keys.astype(np.uint8)).save(
        str(path)
    )
    assert path.stat().st_size < 2.5 * len(keys)

    allocated_before = pa.total_allocated_bytes()
    level = TrieLevel.open(str(path))
    assert pa.total_allocated_bytes() - allocated_before < 1000
    positions = level.find(*np.divmod(np.arange(1_000_000), 1000))
    assert np.array_equal(np.flatnonzero(positions >= 0), keys)
    assert np.array_equal(level.counts(positions[keys]), keys % 3)
    assert np.array_equal(level.codes[positions[keys]], keys.astype(np.uint8))


def test_s3a_uri_is_converted_to_s3_for_arrow(tmp_path, monkeypatch):
    # The bucket does not exist; the mock redirects to a local file.
    from_uri = Mock(return_value=(LocalFileSystem(), str(tmp_path / "level.arrow")))
    monkeypatch.setattr(ngram_trie, "FileSystem", Mock(from_uri=from_uri))
    TrieLevel.of(*np.array([[1], [2], [3]]), np.zeros(1, np.uint8)).save(
        "s3a://made-up/level.arrow"
    )
    assert TrieLevel.open("s3a://made-up/level.arrow").counts(
        np.array([0])
    ).tolist() == [3]
    from_uri.assert_called_with("s3://made-up/level.arrow")


@pytest.mark.parametrize(
    ("order", "most_parcels"), [(1, 1024), (2, 1024), (3, 3), (4, 1024)]
)
def test_scores_match_reference(spark, monkeypatch, order, most_parcels):
    monkeypatch.setattr(parcels, "MOST_PARCELS", most_parcels)
    model = train_ngram_model(
        make_documents_df(spark, TRAINING_DOCS), order, group_bytes=200_000
    )
    scores = (
        score_documents(
            make_documents_df(spark, SCORING_DOCS), model, group_bytes=120_000
        )
        .drop("perplexity")
        .collect()
    )
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[3]))
        for rows in (scores, brute_force(model))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


def test_saved_model_scores_held_out_sentence_above_shuffled_words(spark, tmp_path):
    sentences = [
        f"the {animal} {verb} on the mat"
        for animal in ("cat", "dog")
        for verb in ("sat", "slept", "lay")
    ]
    train_ngram_model(
        make_documents_df(spark, [Doc(*row) for row in enumerate(sentences[1:] * 9)]),
        folder=str(tmp_path),
    )
    held_out_df = make_documents_df(
        spark, [Doc(1, sentences[0]), Doc(2, "mat the on sat cat the")]
    )
    fluent, shuffled = (
        score_documents(held_out_df, load_ngram_model(spark, str(tmp_path)))
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score
    assert fluent.perplexity == pytest.approx(10 ** (-fluent.score / 7))
    with pytest.raises(FileExistsError):
        train_ngram_model(held_out_df, folder=str(tmp_path))


def test_duplicate_rows_spanning_multiple_groups_are_all_counted(spark):
    docs_df = make_documents_df(spark, [*[Doc(None, "a b")] * 500, Doc(1, "a c")])
    model = train_ngram_model(docs_df, group_bytes=300)
    assert (model.tokens, model.vocabulary) == (1503, 4)
    scores = values(
        score_documents(docs_df, model, group_bytes=300), "doc_id", "n_known", "score"
    )
    assert {key[:2]: row_count for key, row_count in scores.items()} == {
        (None, 3): 500,
        (1, 3): 1,
    }


def test_bigram_training_shuffles_texts_and_words_once(spark):
    # Duplicate every row so that row counts distinguish the shuffle of the texts from that of their distinct hashes.
    docs_df = make_documents_df(
        spark,
        [Doc(doc_id, generate_text(doc_id, 50)) for doc_id in range(100)] * 2,
        partitions=1,
    ).localCheckpoint()
    models = []
    stages = collect_stage_metrics(
        spark, lambda: models.append(train_ngram_model(docs_df, group_bytes=10_000))
    )
    shuffles = Counter(stage.rows_shuffled for stage in stages)
    assert shuffles[200] == 1
    # Three shuffles have one batch per (group, shard) pair: word requests, their responses, and bigrams.
    assert (
        shuffles[models[0].shards ** 2]
        + shuffles[models[0].shards * (models[0].shards + 1)]
        == 3
    )


def test_null_and_blank_corpus_leaves_most_shards_empty(spark):
    docs_df = make_documents_df(spark, [Doc(None, None), Doc(1, ""), Doc(1, " ")] * 10)
    model = train_ngram_model(docs_df, group_bytes=10)
    assert (model.shards, model.tokens, model.vocabulary) == (3, 30, 1)
    assert values(score_documents(docs_df, model), "doc_id", "n_known", "score") == {
        (None, 1, 0): 10,
        (1, 1, 0): 20,
    }


def test_empty_input(spark):
    empty_model = train_ngram_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), empty_model).collect() == []
    scores_df = score_documents(
        make_documents_df(spark, [Doc(1, "two words")]), empty_model
    )
    assert values(scores_df, "n_tokens", "n_known", "base_score", "score") == {
        (3, 0, 0, 0): 1
    }

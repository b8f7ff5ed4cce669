"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starwright.llm import queries
from starwright.llm.corpus import read_documents
from starwright.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from starwright.llm.ppm import ContextTree
from tests.llm.support import (
    Doc,
    assert_rows_unchanged,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import values

OTHER_LANGUAGE_SYLLABLES = "ber sch ung ei ch keit ö"
LABELLED_DOCS = [
    *(Doc(doc_id, generate_text(doc_id, 200), lang="aa") for doc_id in range(10)),
    *(
        Doc(doc_id, generate_text(doc_id, 200, OTHER_LANGUAGE_SYLLABLES), lang="bb")
        for doc_id in range(10, 20)
    ),
]


def extract_ngrams(text, order):
    padded = b"\xff" * order + text
    return [padded[i : i + order + 1] for i in range(len(text))]


def reference_code_length(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for training_text in training_texts
        for ngram in extract_ngrams(training_text, order)
    ):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    bits = 0.0
    for ngram in extract_ngrams(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context.get(ngram[start:-1]) for start in range(order + 1))
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            bits -= math.log2(byte_counts.get(ngram[-1], len(byte_counts)) / total)
            if ngram[-1] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    unusable_docs = [
        Doc(20, None, lang="cc"),
        Doc(21, "123", lang="dd"),
        Doc(22, "no label", lang=None),
    ]
    return train_language_model(
        make_documents_df(spark, [*LABELLED_DOCS, *LABELLED_DOCS[:3], *unusable_docs])
    )


def test_code_lengths_match_reference_ppm_with_escapes_and_exclusion(spark, model):
    normalized_by_text = {
        "Kato,  MIRA!\n9 zqx né": "kato mira zqx né",
        "...ka ": "ka ",
        generate_text(50, 300): generate_text(50, 300),
    }
    predictions_df = identify_languages(
        make_documents_df(
            spark, [Doc(*row) for row in enumerate(normalized_by_text)], 1
        ),
        model,
    ).orderBy("doc_id")
    training_texts = [doc.text.encode() for doc in LABELLED_DOCS if doc.lang == "aa"]
    expected = [
        reference_code_length(training_texts, normalized.encode(), model.order)
        for normalized in normalized_by_text.values()
    ]
    assert [row.bits for row in predictions_df.collect()] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("context", [b"ab", b"ra", b"zr", b"zz"])
def test_probabilities_sum_to_one_for_any_context(context):
    counts = Counter(
        int.from_bytes(ngram, "big")
        for ngram in extract_ngrams(b"abracadabra arcade", 2)
    )
    tree = ContextTree(
        np.array(list(counts), np.uint64), np.array(list(counts.values())), 2
    )
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256, dtype=np.uint64)
    assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_edge_case_rows(spark, model):
    docs = [
        *make_edge_case_documents(),
        Doc(1, "12 €?"),
        Doc(
            2,
            f"{generate_text(1, 300)} {generate_text(2, 2000, OTHER_LANGUAGE_SYLLABLES)}",
        ),
        Doc(3, "漢字" * 20),
    ]
    predictions = identify_languages(make_documents_df(spark, docs), model).collect()
    assert list(model.trees) == ["aa", "bb"]
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc.doc_id for doc in docs
    )
    assert {
        row.doc_id for row in predictions if row.lang_pred == "und" and row.score == 0
    } == {1, 1000, 1001, 1002, None}
    by_id = {row.doc_id: row for row in predictions}
    assert (by_id[1007].lang_pred, by_id[1007].score, by_id[2].lang_pred) == (
        "aa",
        1,
        "bb",
    )
    assert by_id[3].score < 0.01


def test_filter_keeps_matching_rows_unchanged(spark, model):
    docs_df = make_documents_df(
        spark,
        [*make_edge_case_documents()[:11], LABELLED_DOCS[-1], Doc(3, "漢字" * 20)],
    )
    filtered_df = filter_by_language(docs_df, model, languages=["aa"])
    assert_rows_unchanged(filtered_df, docs_df)
    assert values(filtered_df, "doc_id") == {1003: 1, None: 2, 1005: 4}


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(
        spark,
        [
            Doc(1, generate_text(1, 99), lang="zz"),
            Doc(2, generate_text(1, 99), lang="yy"),
        ],
    )
    assert values(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == {("yy", 0.5): 2}


def test_sample_bytes_limits_training_data(spark):
    docs = [Doc(doc_id, generate_text(doc_id, 100)) for doc_id in range(40)]
    sampled_model = train_language_model(make_documents_df(spark, docs), sample_bytes=1)
    bits = (
        identify_languages(make_documents_df(spark, docs[:1]), sampled_model)
        .first()
        .bits
    )
    single_doc_code_lengths = [
        reference_code_length(
            [doc.text.encode()], docs[0].text.encode(), sampled_model.order
        )
        for doc in docs
    ]
    assert any(
        bits == pytest.approx(expected, rel=1e-5)
        for expected in single_doc_code_lengths
    )


def test_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_documents_df(spark, []))
    assert values(
        identify_languages(make_documents_df(spark, LABELLED_DOCS), empty_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 20}


def test_held_out_accuracy(spark, sample):
    held_out_df = (
        queries.language_id(spark, sample)
        .filter("held_out")
        .join(read_documents(spark, sample), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98

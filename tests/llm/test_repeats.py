"""Tests of suffix-array deduplication against a brute-force reference that indexes every byte window."""

import math
import os.path
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import parcels
from starwright.llm.corpus import read_documents
from starwright.llm.repeats import remove_duplicate_substrings
from starwright.llm.suffixes import (
    longest_previous_factors,
    next_smaller,
    previous_smaller,
)
from tests.llm.support import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def brute_force(docs, min_length):
    encoded_docs = [
        (doc, math.inf if doc.doc_id is None else doc.doc_id, (doc.text or "").encode())
        for doc in docs
    ]
    first_seen = {}
    for _, rank, data in sorted(encoded_docs, key=lambda entry: entry[1]):
        for offset in range(len(data) - min_length + 1):
            first_seen.setdefault(data[offset : offset + min_length], rank)
    results = Counter()
    for doc, rank, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if first_seen[data[offset : offset + min_length]] < rank:
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(
            (span.start(), len(span[0])) for span in re.finditer(b"x+", removal_mask)
        )
        results[
            doc.doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def collect_results(deduplicated_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(row.spans), bytes(row.kept))
        for row in deduplicated_df.collect()
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4),
            st.integers(0, 5),
        )
    )
)
def test_longest_previous_factors_match_brute_force(rows):
    suffixes = np.array([suffix for suffix, _ in rows], np.uint8).reshape(-1, 4)
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_position in rows
                if other_position < position
            ),
            default=0,
        )
        for suffix, position in rows
    ]
    assert (
        longest_previous_factors(
            suffixes, np.array([position for _, position in rows])
        ).tolist()
        == expected
    )


def test_nearest_smaller_values():
    heights = np.array([3, 1, 4, 4, 5, 2, 6, 1, 0])
    assert previous_smaller(heights).tolist() == [-1, -1, 1, 1, 3, 1, 5, -1, -1]
    assert next_smaller(heights).tolist() == [1, 8, 5, 5, 5, 7, 7, 8, -1]


@pytest.mark.parametrize("frequent", [1024, 3])
def test_edge_cases_and_injected_duplicates_match_brute_force(spark, frequent):
    passage = generate_text(77, 60, "ab cd ef gh ij")
    long_text = make_edge_case_documents()[-1].text
    docs = [
        *make_edge_case_documents(),
        *(
            Doc(
                doc_id,
                f"{generate_text(doc_id, 9)}|{passage[: 45 + doc_id]}|{generate_text(-doc_id, 9)}",
            )
            for doc_id in range(40)
        ),
        *(Doc(doc_id, generate_text(5, 50)) for doc_id in range(100, 200)),
        *(
            Doc(doc_id, pattern * 3000)
            for doc_id, pattern in zip(
                range(300, 306), ["a", "ab", "\x00", "a", "ba", "\x00"]
            )
        ),
        Doc(400, generate_text(400, 30) * 2),
        Doc(2000, long_text[-70_000:]),
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, docs), group_bytes=100_000, frequent=frequent
    )
    assert collect_results(deduplicated_df) == brute_force(docs, 50)


@pytest.mark.parametrize(
    ("length", "frequent", "most_parcels"), [(1, 1024, 1024), (9, 20, 2), (17, 2, 1024)]
)
def test_dense_random_duplicates_match_brute_force(
    spark, monkeypatch, length, frequent, most_parcels
):
    monkeypatch.setattr(parcels, "MOST_PARCELS", most_parcels)
    rng = random.Random(length)
    docs = [
        Doc(rng.randrange(150), "".join(rng.choices("a\x00", k=rng.randrange(90))))
        for _ in range(200)
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, docs), length, group_bytes=2000, frequent=frequent
    )
    assert collect_results(deduplicated_df) == brute_force(docs, length)


def test_identical_rows_spanning_groups_are_not_deduplicated_against_each_other(spark):
    docs = [
        Doc(1, generate_text(1, 20)),
        *[Doc(2, generate_text(1, 20) + generate_text(2, 20))] * 300,
        Doc(3, generate_text(2, 20)),
    ]
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(spark, docs), group_bytes=5000)
    ) == brute_force(docs, 50)


def test_whole_characters_option_preserves_partially_matched_characters(spark):
    # In UTF-8, é shares its last byte with ĩ and its first with è; the two emoji differ only in their last byte.
    docs_df = make_documents_df(
        spark,
        [Doc(1, "é-ß-é 🙂"), Doc(2, "ĩ-ß-è"), Doc(3, "🙃"), Doc(4, "🙂"), Doc(5, None)],
    )
    deduplicated_df = (
        remove_duplicate_substrings(docs_df, 3, whole_characters=True)
        .orderBy("doc_id")
        .selectExpr("string(kept)", "size(spans)")
    )
    assert deduplicated_df.collect() == [
        ("é-ß-é 🙂", 0),
        ("ĩè", 1),
        ("🙃", 0),
        ("", 1),
        ("", 0),
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs_df = read_documents(spark, str(data_dir / "sf0.001"))
    assert collect_results(remove_duplicate_substrings(docs_df)) == brute_force(
        docs_df.collect(), 50
    )


def test_handles_empty_input_and_documents_shorter_than_window(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
    short_docs = [Doc(1, None), Doc(2, "short"), Doc(3, "short")]
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(spark, short_docs))
    ) == brute_force(short_docs, 50)

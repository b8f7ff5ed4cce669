"""Tests for sequence packing against the reference tokenizer and a sequential deficit round-robin simulation."""

import os
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm.packing import (
    CREDIT_PER_TOKEN,
    RoundRobin,
    assemble_sequences,
    pack_documents,
)
from starwright.llm.tokenizing import Encoder
from tests.llm.support import (
    Doc,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import values

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\xa0\u2003\x85\x1c",
    "  ",
    "a",
    "The",
    "'s",
    "'",
    "1",
    "é",
    "🙂",
    "<|endoftext|>",
]
DOCS = [
    Doc(doc_id, generate_text(doc_id, doc_id % 50), "aaaaaabbbc"[doc_id % 10])
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(VOCABULARY))


@pytest.fixture(
    scope="module",
    params=list(product(["byte_bpe_50k.json", "word_bpe_49k.json"], [False, True])),
)
def encoder_and_tokenizer(request):
    filename, specials_as_text = request.param
    tokenizer_json = VOCABULARY.with_name(filename).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = specials_as_text
    return Encoder(tokenizer_json, specials_as_text), tokenizer


def pack(docs_df, **options):
    return pack_documents(docs_df, str(VOCABULARY), end_id=1, **options)


def assert_round_trip(segments, docs, tokenizer, window):
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and len(segment.ids) == 4 * segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        all(
            sequence_lengths[sequence_id] == window
            for sequence_id in range(len(sequence_lengths) - 1)
        )
        and max(sequence_lengths.values()) <= window
    )

    ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = ids_by_doc[
            segment.doc_id, segment.doc_tokens, segment.source, segment.position
        ]
        assert segment.start == len(ids)
        ids.extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        (doc, (*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1))
        for doc in docs
    ]
    assert Counter(
        (*key[:3], tuple(ids)) for key, ids in ids_by_doc.items()
    ) == Counter((doc.doc_id, len(ids), doc.source, ids) for doc, ids in expected)


@settings(database=None, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, text):
    encoder, tokenizer = encoder_and_tokenizer
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("unit", [" ", "a"])
def test_long_character_run_matches_reference_tokenizer(tokenizer, unit):
    text = unit * 1_100_000 + "end"
    ids = Encoder(VOCABULARY.read_text("utf-8")).encode(text)
    assert np.array_equal(ids, tokenizer.encode(text, add_special_tokens=False).ids)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 30)), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_positions_match_deficit_round_robin_simulation(queues, tokens_per_round):
    sizes, weights = zip(*queues)
    schedule = RoundRobin.of(sizes, weights, tokens_per_round)
    stream = []
    deficits = [0] * len(sizes)
    emitted = [0] * len(sizes)
    while len(stream) < sum(sizes):
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            while deficits[queue] >= CREDIT_PER_TOKEN and emitted[queue] < sizes[queue]:
                stream.append((queue, emitted[queue]))
                deficits[queue] -= CREDIT_PER_TOKEN
                emitted[queue] += 1
    assert schedule.place_of(*np.array(stream).T).tolist() == list(range(len(stream)))


def test_windows_match_target_proportions_regardless_of_partitioning(
    spark, tokenizer, configure
):
    segments = pack(make_documents_df(spark, DOCS), window=256).collect()
    assert_round_trip(segments, DOCS, tokenizer, 256)
    totals, per_window = Counter(), Counter()
    for segment in segments:
        totals[segment.source] += segment.length
        per_window[segment.sequence_id, segment.source] += segment.length
    for sequence_id in range(totals.total() // 256):
        assert all(
            abs(per_window[sequence_id, source] - 256 * totals[source] / totals.total())
            <= 2
            for source in totals
        )

    configure("spark.sql.shuffle.partitions", "3")
    assert Counter(
        pack(make_documents_df(spark, DOCS[::-1], 5), window=256).collect()
    ) == Counter(segments)


def test_explicit_weights_apply_until_source_is_exhausted(spark, tokenizer):
    segments = pack(
        make_documents_df(spark, DOCS),
        window=64,
        weights={"a": 1, "b": 100, "c": 100},
        windows_per_round=2,
    ).collect()
    assert_round_trip(segments, DOCS, tokenizer, 64)
    initial_token_counts = Counter(
        segment.source
        for segment in segments
        if segment.sequence_id < 20
        for _ in range(segment.length)
    )
    assert initial_token_counts == pytest.approx({"a": 6, "b": 637, "c": 637}, abs=2)


def test_edge_case_rows(spark, tokenizer, nothing_is_small):
    assert_round_trip(
        pack(make_documents_df(spark, make_edge_case_documents())).collect(),
        make_edge_case_documents(),
        tokenizer,
        2048,
    )


def test_upsampled_copies_are_rarely_adjacent(spark):
    doc_ids = [
        row.doc_id
        for row in pack(make_documents_df(spark, DOCS * 2))
        .filter("start = 0")
        .sort("source", "position")
        .collect()
    ]
    assert (
        len(doc_ids) == 800
        and sum(first == second for first, second in zip(doc_ids, doc_ids[1:])) < 10
    )


def test_specials_as_text_prevents_end_token_injection(spark, tokenizer):
    text = "before <|endoftext|> after"
    end_id = tokenizer.token_to_id("<|endoftext|>")
    segment = pack_documents(
        make_documents_df(spark, [Doc(1, text)]),
        str(VOCABULARY),
        end_id=end_id,
        specials_as_text=True,
    ).first()
    *ids, last_id = np.frombuffer(segment.ids, "<u4").tolist()
    assert last_id == end_id and end_id not in ids and tokenizer.decode(ids) == text


def test_sequences_are_padded(spark):
    sequences_df = assemble_sequences(
        pack(make_documents_df(spark, [Doc(1, "Hello world")]), window=2),
        window=2,
        pad_id=7,
    )
    expected_ids = [
        np.array(token_ids, "<u4").tobytes() for token_ids in ([15496, 995], [1, 7])
    ]
    assert values(sequences_df, "sequence_id", "length", "ids") == {
        (0, 2, expected_ids[0]): 1,
        (1, 1, expected_ids[1]): 1,
    }


def test_empty_input(spark):
    assert assemble_sequences(pack(make_documents_df(spark, []))).collect() == []

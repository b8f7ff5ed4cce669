"""Tests of SimHash fingerprints and their connected components against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starwright.llm.pigeonring import find_near_duplicate_edges, find_viable_chains
from starwright.llm.simhash import drop_near_duplicates, mark_near_duplicates
from tests.llm.support import (
    Doc,
    assert_rows_unchanged,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import values

DOCS = [
    *make_edge_case_documents(),
    *(
        Doc(
            number,
            f"{generate_text(number % 7, 600)} {generate_text(number, number % 9)}",
        )
        for number in range(60)
    ),
    *(
        Doc(key, "Hot  text\nin MANY copies" if key % 2 else "hot text in many copies")
        for key in range(99, 400)
    ),
]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_similar_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_all_pairs_reference(spark, nothing_is_small):
    doc_fingerprints = [(doc.doc_id, reference_simhash(doc.text)) for doc in DOCS]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_similar_pairs(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 2
    expected = Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, bits in doc_fingerprints
                    if bits in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )
    assert (
        values(
            mark_near_duplicates(make_documents_df(spark, DOCS)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 1024), (3, 1024), (3, 12), (5, 60)]
)
def test_oversized_buckets_preserve_connectivity(spark, distance, bucket_limit):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [to_signed_int64(bits) for bits in fingerprints]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        bucket_limit,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_similar_pairs(fingerprints, distance)
    )


def test_chain_filter_prunes_pairs_exceeding_prefix_threshold():
    differing_bits = np.array([0x7000, 0x0030, 0x0310, 0x1110, 0xF000])
    ring_masks = np.tile([0x000F, 0x00F0, 0x0F00, 0xF000], (len(differing_bits), 1))
    assert find_viable_chains(differing_bits, ring_masks).tolist() == [0, 3, 4]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            Doc(7, "a b c"),
            Doc(3, "A  B  C"),
            Doc(3, "A B C"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_unchanged(deduplicated_df, docs_df)
    assert values(deduplicated_df, "doc_id") == Counter(
        [3, 1000, 1003, None, 1005, 1005, -(2**63), 2**63 - 2, 1007]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []

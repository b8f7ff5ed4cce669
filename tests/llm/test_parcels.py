"""Tests that records reach their receivers and responses return in order, with direct or multi-hop routing."""

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import parcels
from starwright.llm.parcels import (
    DocumentGroups,
    MessageBatch,
    response_order,
    make_records,
)
from tests.llm.support import Doc, make_documents_df
from tests.support.compare import values


@pytest.mark.parametrize(
    ("most_parcels", "sent_parcels"), [(1024, 20 * 27), (3, 3 * 27)]
)
def test_each_request_receives_matching_response(
    spark, monkeypatch, most_parcels, sent_parcels
):
    monkeypatch.setattr(parcels, "MOST_PARCELS", most_parcels)
    record_dtype = np.dtype([("number", "i8"), ("text", "u1", (3,))])

    def build_requests(docs):
        numbers = np.random.default_rng(docs["doc_id"][0].as_py()).integers(
            2**40, size=1000
        )
        return MessageBatch(
            numbers % 27,
            make_records(
                record_dtype, 1000, number=numbers, text=numbers[:, None] >> [0, 8, 16]
            ),
        )

    def add_receiver_id(receiver_id, inbox):
        group_ids, records = inbox.read(record_dtype)
        records["number"] += receiver_id
        yield MessageBatch(group_ids, records, topic=5)

    def check_responses(docs, inbox):
        receiver_ids, records, _ = build_requests(docs)
        records["number"] += receiver_ids
        return pa.table(
            {
                "agree": [
                    np.array_equal(
                        records[response_order(receiver_ids)],
                        inbox.read(record_dtype, 5)[1],
                    )
                ]
            }
        )

    groups = DocumentGroups(
        make_documents_df(spark, [Doc(doc_id, "x") for doc_id in range(400)]),
        group_bytes=20,
        receivers=27,
    )
    requests_df = groups.send(lambda docs, _: [build_requests(docs)])
    assert requests_df.count() == sent_parcels
    assert values(
        groups.results(
            check_responses,
            groups.answer(add_receiver_id, requests_df),
            "agree boolean",
        ),
        "agree",
    ) == {True: 20}


@pytest.mark.parametrize("hot", [Doc(7, "x"), Doc(None, None)])
def test_duplicate_rows_are_distributed_across_groups(spark, nothing_is_small, hot):
    groups = DocumentGroups(
        make_documents_df(
            spark, [*(Doc(doc_id, "y") for doc_id in range(1000)), *[hot] * 1000]
        ),
        group_bytes=200,
    )
    sizes_df = groups.results(
        lambda docs, _: pa.table({"rows": [len(docs)]}),
        groups.send(lambda *_: []),
        "rows long",
    )
    row_counts = [group.rows for group in sizes_df.collect()]
    assert sum(row_counts) == 2000 and max(row_counts) < 300

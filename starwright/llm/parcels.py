"""Compact shuffles of one record per word or passage, at a few bytes per record.

One Spark row per word would be several times larger than the corpus. Instead, documents are hashed into numbered
groups of bounded size, and all records from a group to one receiver are shuffled as one compressed row, a packet.
Groups and records are sorted after the shuffle, so a retried task emits identical records.

With very many receivers, a packet would hold a single record. Records are then routed in two or three hops, each of
which resolves one digit of the receiver's id, so packets stay as full as they are for a small corpus.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import sizes_to_offsets, runs
from starwright.llm.corpus import (
    doc_id,
    get_shuffle_partitions,
    text_or_empty,
    with_copy_numbers,
)
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

# Maximum fan-out: the number of packets one sender may produce per hop.
MOST_PARCELS = 1024

_PACKET_DDL = (
    "node int, topic int, records int, number_bytes int, text_bytes int, content binary"
)
_PACKET_ARROW_SCHEMA = pa.schema(
    (name, "int32" if sql_type == "int" else sql_type)
    for name, sql_type in map(str.split, _PACKET_DDL.split(","))
)
_ADDRESS_BYTES = 8

_MIN_GROUP_BYTES = 2**17
_MAX_GROUPS_PER_PARTITION = 32


class MessageBatch(NamedTuple):
    """A structured array of records, and the receiver id of each record."""

    receivers: np.ndarray
    records: np.ndarray
    topic: int = 0


@dataclass(frozen=True)
class Inbox:
    """The packets delivered to one receiver."""

    parcels: pa.Table

    def read(self, dtype: np.dtype, topic: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the sender ids and records for a topic, sorted by sender and then by send order."""
        rows = _decode_packets(self.parcels, topic, _ADDRESS_BYTES + dtype.itemsize)
        senders, _ = _decode_addresses(rows)
        order = response_order(senders)
        return senders[order], rows[:, _ADDRESS_BYTES:].take(order, axis=0).reshape(
            -1
        ).view(dtype)


def make_records(
    dtype: np.dtype, size: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array of records. Omitted fields are zero, and compress to almost nothing in a packet."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def response_order(receivers: np.ndarray) -> np.ndarray:
    """Return record indexes in the order their responses arrive, assuming one response per record."""
    return np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )


class DocumentGroups:
    """Documents in ``count`` groups of at most about ``group_bytes``, which exchange messages with numbered receivers.

    There may be up to ``max(count, receivers)`` receivers. A callback takes either a group's documents (sorted by id,
    nulls last) or a receiver's id, followed by its inbox. Within a query, the texts are shuffled once.
    """

    def __init__(self, docs: DataFrame, group_bytes: int, receivers: int = 1) -> None:
        texts, total_bytes = _hash_documents(docs, group_bytes)
        partitions = get_shuffle_partitions(docs)
        self.count = max(
            math.ceil(total_bytes / group_bytes),
            min(partitions, total_bytes // _MIN_GROUP_BYTES),
            1,
        )
        num_nodes = max(self.count, receivers)
        self._partitions = min(
            num_nodes, max(partitions, num_nodes // _MAX_GROUPS_PER_PARTITION)
        )
        self._hops = next(hops for hops in count(1) if MOST_PARCELS**hops >= num_nodes)
        self._base = next(base for base in count(1) if base**self._hops >= num_nodes)
        self._texts = self.delivered(
            texts.selectExpr("doc_id", "text", f"int(pmod(draw, {self.count})) AS node")
        )

    def send(
        self,
        func: Callable[[pa.Table, Inbox], Iterable[MessageBatch]],
        packets: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each group and its incoming packets, and return the outgoing packets."""
        base = self._base
        return self._relayed(
            self._at_groups(
                lambda group, *args: _serialize_messages(group, func(*args), base),
                packets,
            )
        )

    def answer(
        self, func: Callable[[int, Inbox], Iterable[MessageBatch]], packets: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each receiver of ``packets``, and return the response packets for the groups."""
        base = self._base
        return self._relayed(
            self._at_nodes(
                lambda node, inbox: _serialize_messages(node, func(node, inbox), base),
                packets,
            )
        )

    def results(
        self,
        func: Callable[[pa.Table, Inbox], pa.Table],
        packets: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each group and its incoming packets, and return the resulting rows."""
        return self._at_groups(lambda _, *args: func(*args), packets, schema)

    def receiver_results(
        self, func: Callable[[int, Inbox], pa.Table], packets: DataFrame, schema: str
    ) -> DataFrame:
        """Return the rows from applying ``func`` to each of the first ``count`` receivers, even with no packets."""
        return self._at_nodes(func, self.with_roll_call(packets), schema)

    def with_roll_call(self, packets: DataFrame) -> DataFrame:
        """Add an empty placeholder packet for each of the first ``count`` receivers."""
        placeholders = packets.sparkSession.range(self.count).selectExpr(
            "int(id)", "-1", "0", "0", "0", "binary('')"
        )
        return packets.union(placeholders)

    def delivered(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by node id. Reading them again reuses the shuffle output."""
        return rows.repartitionById(self._partitions, "node")

    def _at_groups(
        self,
        func: Callable[..., pa.Table],
        packets: DataFrame | None,
        schema: str = _PACKET_DDL,
    ) -> DataFrame:
        def apply_group(
            key: tuple[pa.Scalar, ...], texts: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            return func(
                key[0].as_py(),
                texts.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
                Inbox(incoming),
            )

        def apply_group_without_packets(
            key: tuple[pa.Scalar, ...], texts: pa.Table
        ) -> pa.Table:
            return apply_group(key, texts, _PACKET_ARROW_SCHEMA.empty_table())

        groups = self._texts.groupBy("node")
        if packets is None:
            return groups.applyInArrow(apply_group_without_packets, schema)
        return groups.cogroup(self.delivered(packets).groupBy("node")).applyInArrow(
            apply_group, schema
        )

    def _at_nodes(
        self,
        func: Callable[..., pa.Table],
        packets: DataFrame,
        schema: str = _PACKET_DDL,
    ) -> DataFrame:
        def apply_node(key: tuple[pa.Scalar, ...], incoming: pa.Table) -> pa.Table:
            return func(key[0].as_py(), Inbox(incoming))

        return self.delivered(packets).groupBy("node").applyInArrow(apply_node, schema)

    def _relayed(self, packets: DataFrame) -> DataFrame:
        for hop in range(2, self._hops + 1):
            packets = self._at_nodes(
                partial(_forward_packets, self._base**hop), packets
            )
        return packets


def _hash_documents(docs: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Return each id and text with its grouping hash, ``draw``, and the total text bytes (at least one per row).

    Hashing both id and text spreads duplicate texts and null ids across groups. Duplicate rows that would overflow
    a group are salted with their copy number and rehashed.
    """
    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    hash_counts = (
        texts.selectExpr("draw", "greatest(octet_length(text), 1) AS size")
        .groupBy("draw", "size")
        .count()
    )
    skew_condition = f"count > 1 AND count * size > {group_bytes}"
    total_bytes, has_skew = hash_counts.selectExpr(
        "coalesce(sum(count * size), 0)", f"any({skew_condition})"
    ).first()
    if has_skew:
        skewed_keys = materialize(hash_counts.filter(skew_condition).select("draw"))
        duplicates = with_copy_numbers(
            lookup_join(texts, skewed_keys, "draw", "left_semi")
        )
        salted = duplicates.selectExpr("doc_id", "text", "xxhash64(draw, copy) AS draw")
        texts = lookup_join(texts, skewed_keys, "draw", "left_anti").unionByName(salted)
    return texts, total_bytes


def _serialize_messages(
    sender: int, messages: Iterable[MessageBatch], settled: int
) -> pa.Table:
    packets = [_PACKET_ARROW_SCHEMA.empty_table()]
    for receivers, records, topic in messages:
        addresses = (
            np.column_stack([np.full(len(records), sender), receivers])
            .astype(np.int32)
            .view(np.uint8)
        )
        rows = np.hstack(
            [addresses, records.view(np.uint8).reshape(len(records), records.itemsize)]
        )
        text_bytes = sum(
            dtype.itemsize for dtype, _ in records.dtype.fields.values() if dtype.shape
        )
        packets.append(_encode_packets(sender, rows, topic, text_bytes, settled))
    return pa.concat_tables(packets)


def _forward_packets(settled: int, node: int, inbox: Inbox) -> pa.Table:
    formats = inbox.parcels.group_by(["topic", "number_bytes", "text_bytes"]).aggregate(
        []
    )
    return pa.concat_tables(
        _encode_packets(
            node,
            _decode_packets(inbox.parcels, topic, number_bytes + text_bytes),
            topic,
            text_bytes,
            settled,
        )
        for topic, number_bytes, text_bytes in zip(*formats.to_pydict().values())
    )


def _decode_addresses(rows: np.ndarray) -> np.ndarray:
    """Return the sender and receiver ids of records serialized as rows of bytes."""
    return rows[:, :_ADDRESS_BYTES].view(np.int32).T


def _encode_packets(
    node: int, rows: np.ndarray, topic: int, text_bytes: int, settled: int
) -> pa.Table:
    """Compress the rows into one packet per next-hop node.

    The next hop combines the receiver's low digits (modulo ``settled``) with this node's high digits. Numeric fields
    are byte-transposed for better compression; any trailing text compresses best unchanged.
    """
    next_hops = _decode_addresses(rows)[1] % settled + node // settled * settled
    order = response_order(next_hops)
    starts, sizes = runs(next_hops[order])
    codec = pa.Codec("zstd", 1)
    number_bytes = rows.shape[1] - text_bytes
    batches = (
        rows.take(order[start : start + size], axis=0)
        for start, size in zip(starts, sizes)
    )
    payloads = [
        codec.compress(
            np.append(batch[:, :number_bytes].T, batch[:, number_bytes:]), asbytes=True
        )
        for batch in batches
    ]
    topics, *widths = (
        np.full(len(sizes), constant) for constant in (topic, number_bytes, text_bytes)
    )
    return pa.table(
        [next_hops[order[starts]], topics, sizes, *widths, payloads],
        schema=_PACKET_ARROW_SCHEMA,
    )


def _decode_packets(packets: pa.Table, topic: int, width: int) -> np.ndarray:
    packets = packets.filter(pc.equal(packets["topic"], topic))
    sizes = packets["records"].to_pylist()
    numeric_widths = packets["number_bytes"].to_pylist()
    rows = np.empty((sum(sizes), width), np.uint8)
    codec = pa.Codec("zstd")
    for start, size, number_bytes, payload in zip(
        sizes_to_offsets(sizes), sizes, numeric_widths, packets["content"]
    ):
        decompressed = np.frombuffer(
            codec.decompress(payload.as_buffer(), size * width), np.uint8
        )
        rows[start : start + size, :number_bytes] = (
            decompressed[: number_bytes * size].reshape(number_bytes, size).T
        )
        rows[start : start + size, number_bytes:] = decompressed[
            number_bytes * size :
        ].reshape(size, -1)
    return rows

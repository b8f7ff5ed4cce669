"""Mixture-controlled packing: deficit round-robin over source queues (Shreedhar and Varghese, 1996).

In every round, each source's queue is credited its share of a window and emits as many whole tokens as its credit
covers. The remaining fraction, its deficit, carries over to the next round. The emitted tokens form one stream,
which is split into windows, so every window but the last is full and holds each source in its target proportion.

A queue has emitted ``floor(rounds * quantum)`` tokens after any number of rounds. A task can therefore compute the
deficits carried over from all earlier windows and partitions without waiting for them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
)
from starwright.llm.corpus import doc_key, text_or_empty, with_copy_numbers
from starwright.llm.queues import (
    Source,
    collect_source_sizes,
    with_positions,
    with_queue_numbers,
)
from starwright.llm.tokenizing import Encoder
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id long, source string, position long, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)

# Credit uses fixed-point arithmetic with this scale, so that all tasks compute identical values.
CREDIT_PER_TOKEN = 2**16

_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule, defined by each queue's token count and credit per round."""

    sizes: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, sizes: list[int], weights: list[float], tokens_per_round: int
    ) -> "RoundRobin":
        """Build a schedule that allocates the credit for ``tokens_per_round`` by weight."""
        cumulative_credit = np.rint(
            np.cumsum([0.0, *weights])
            / (sum(weights) or 1)
            * tokens_per_round
            * CREDIT_PER_TOKEN
        )
        return cls(
            np.array(sizes, np.int64),
            np.maximum(np.diff(cumulative_credit), 1).astype(np.int64),
        )

    def round_of(self, queues: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given position."""
        return ((positions + 1) * CREDIT_PER_TOKEN - 1) // self.quanta[queues]

    def sent(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after the given number of rounds."""
        rounds = np.minimum(rounds, self.round_of(queues, self.sizes[queues] - 1) + 1)
        return np.minimum(
            rounds * self.quanta[queues] // CREDIT_PER_TOKEN, self.sizes[queues]
        )

    def place_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map token positions within their queues to offsets in the combined stream."""
        rounds = self.round_of(queues, positions)
        stream_offsets = positions - self.sent(queues, rounds)
        for queue in range(len(self.sizes)):
            stream_offsets += self.sent(queue, rounds + (queue < queues))
        return stream_offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    weights: Mapping[Source, float] | None = None,
    windows_per_round: int = 1,
    specials_as_text: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Tokenize every row, append ``end_id``, and pack all token ids into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``source``, the document's ``position`` in its queue,
    ``doc_tokens``, ``start`` and ``length`` in the document, ``sequence_id``, ``offset`` in the sequence, and the
    ``ids`` as little-endian 32-bit integers. The result depends only on the input rows and the ``seed``.

    ``weights`` are the target proportions. They default to each source's share of the tokens, the only proportions
    that can hold to the last window; otherwise the remaining sources fill the windows once one is exhausted. A larger
    ``windows_per_round`` gives longer pieces, and the proportions then hold over that many windows.

    Null is treated as a regular source. A null or empty text yields only ``end_id``, and a long one spans sequences.
    Rows with a null id and duplicate rows are all packed, each at its own pseudorandom ``position``.

    ``tokenizer_file`` is read on the machine running the application code. If ``end_id`` is one of its special tokens,
    set ``specials_as_text``, so that a literal occurrence of that token is not mistaken for the end of a document.
    """
    if min(window, windows_per_round) < 1 or end_id < 0:
        raise ValueError(
            "window and windows_per_round must be positive, and end_id not negative."
        )
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = Encoder(file.read(), specials_as_text)
    storage_dtype = np.min_scalar_type(max(encoder.highest_id, end_id))
    tokenized = materialize(_tokenize_documents(docs, encoder, end_id, storage_dtype))

    sizes = collect_source_sizes(tokenized)
    source_weights = [
        (sizes if weights is None else weights).get(source, 0) for source in sizes
    ]
    if min(source_weights, default=1) <= 0:
        raise ValueError("Every source is packed, so each needs a positive weight.")
    schedule = RoundRobin.of(
        list(sizes.values()), source_weights, window * windows_per_round
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(to_byte_buffer(batch["ids"])[1], _CHUNK_BYTES):
                yield _split_into_pieces(batch[chunk], storage_dtype, schedule, window)

    queued = with_queue_numbers(with_copy_numbers(tokenized.drop("ids")), list(sizes))
    ids = tokenized.select("doc_key", "ids").dropDuplicates(["doc_key"])
    positioned = lookup_join(
        with_positions(queued, "queue", "size", seed),
        ids,
        "doc_key",
        profile=tokenized.select("doc_key"),
    )
    return positioned.select(
        "doc_key.doc_id", "source", "queue", "position", "size", "ids"
    ).mapInArrow(split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``: ``length``, padded ``ids`` and ``piece_offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "length",
        padded.alias("ids"),
        F.col("parts.offset").alias("piece_offsets"),
    )


def _tokenize_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        end_bytes = storage_dtype.type(end_id).tobytes()
        ids = (
            encoder.encode(text.as_py()).astype(storage_dtype).tobytes() + end_bytes
            for text in texts
        )
        return pa.array(ids, pa.binary(), size=len(texts))

    ids = F.arrow_udf(tokenize, "binary")(text_or_empty()).alias("ids")
    tokenized = docs.select(doc_key(), F.col("source").cast("string"), ids)
    return tokenized.withColumn(
        "size", F.expr(f"length(ids) div {storage_dtype.itemsize}")
    )


def _split_into_pieces(
    docs: pa.RecordBatch, storage_dtype: np.dtype, schedule: RoundRobin, window: int
) -> pa.RecordBatch:
    queues, positions, sizes = (
        docs[name].to_numpy() for name in ("queue", "position", "size")
    )
    doc_offsets = sizes_to_offsets(sizes)

    # Split each document at round boundaries. With a quantum below one token, every token is a separate piece.
    first_rounds = schedule.round_of(queues, positions)
    piece_counts = np.minimum(
        schedule.round_of(queues, positions + sizes - 1) - first_rounds + 1, sizes
    )
    rows, piece_indexes = np.repeat(np.arange(len(docs)), piece_counts), concat_ranges(
        0, piece_counts
    )
    starts = np.maximum(
        schedule.sent(queues[rows], first_rounds[rows] + piece_indexes)
        - positions[rows],
        piece_indexes,
    )
    lengths = np.diff(doc_offsets[rows] + starts, append=doc_offsets[-1])
    stream_offsets = schedule.place_of(queues[rows], positions[rows] + starts)

    # Split again at window boundaries.
    window_counts = (
        (stream_offsets + lengths - 1) // window - stream_offsets // window + 1
    )
    sequence_ids = concat_ranges(stream_offsets // window, window_counts)
    rows, starts, stream_offsets = (
        np.repeat(column, window_counts) for column in (rows, starts, stream_offsets)
    )
    split_offsets = np.maximum(sequence_ids * window - stream_offsets, 0)
    bounds = np.append(doc_offsets[rows] + starts + split_offsets, doc_offsets[-1])
    return pa.record_batch(
        {
            **{
                name: docs[name].take(rows) for name in ("doc_id", "source", "position")
            },
            "doc_tokens": sizes[rows],
            "start": starts + split_offsets,
            "length": np.diff(bounds),
            "sequence_id": sequence_ids,
            "offset": (stream_offsets + split_offsets) % window,
            "ids": to_binary_array(
                to_byte_buffer(docs["ids"])[0].view(storage_dtype).astype("<u4"), bounds
            ),
        }
    )

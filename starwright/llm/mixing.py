"""Mixing sources to target weights, by fixed-length blocks of words.

Each source's documents are shuffled and laid end to end, and that stream is cut into blocks. Every output shard
draws how many blocks it takes from each source. A source's draws, counted across all shards, are mapped through a
pseudorandom permutation of its blocks, a new one for each pass over it, and then joined to the blocks by index.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import concat_ranges, mix64
from starwright.llm.corpus import (
    WORD_PATTERN,
    array_literal,
    deduplicate_by_row_key,
    full_row_key,
    text_or_empty,
    with_copy_numbers,
)
from starwright.llm.queues import (
    Source,
    collect_source_sizes,
    with_positions,
    with_queue_numbers,
)
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

_SLOTS_SCHEMA = (
    "shard long, slot long, queue int, epoch long, block long, block_words long"
)
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mixture:
    """Which words of which documents a mix takes, and where it puts them.

    ``members`` has a row per input row, with its ``size`` and its ``position`` in its source's stream. ``pieces``
    has a row per run of a document's words in a drawn block: ``shard``, ``slot``, ``offset`` in the block, ``epoch``,
    and ``start`` and ``length`` in the document.
    """

    docs: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Per input row: ``doc_id``, ``size``, ``source_size``, ``target``, the words ``taken``, and ``source``."""
        member = ["queue", "doc_key", "copy"]
        taken = self.pieces.groupBy(*member).agg(F.sum("length").alias("taken"))
        return self.members.join(taken, member, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """The mix itself: ``shard``, ``slot``, ``source`` and the block's ``words``."""
        cuts = F.collect_list(
            F.struct("shard", "slot", "offset", "start", "length")
        ).alias("cuts")
        wanted = self.pieces.groupBy("doc_key", "source", "position").agg(cuts)
        split = self._with_rows(wanted).withColumn(
            "words", F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0)
        )
        parts = split.selectExpr("source", "words", "inline(cuts)").selectExpr(
            "shard",
            "slot",
            "source",
            "struct(offset, slice(words, int(start) + 1, int(length)) AS words) AS part",
        )
        words = F.flatten(F.sort_array(F.collect_list("part"))["words"])
        return parts.groupBy("shard", "slot", "source").agg(words.alias("words"))

    def documents(self) -> DataFrame:
        """The mix rounded to whole input rows: each as often as its middle word was drawn, with all its columns."""
        middles = self.pieces.filter(
            "size div 2 BETWEEN start AND start + length - 1"
        ).select("doc_key")
        return self._with_rows(middles).select("row.*")

    def _with_rows(self, wanted: DataFrame) -> DataFrame:
        return lookup_join(
            wanted, deduplicate_by_row_key(self.docs), "doc_key", profile=self.members
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Draw ``share`` times the corpus's words from its sources by weight, and no source over ``max_epochs`` times.

    Every source gives its target, rounded to a word, and repeats a word only after it has given all. Blocks have
    ``block_words`` words, but for a source's last of each pass; shards have ``shard_blocks``, but for the last.
    The result depends only on the rows and the ``seed``.

    Null is a source like any other, and one without a weight gives nothing. A null or blank text has no words and
    is never drawn; a long one spans blocks. Rows with a null or shared id and repeated rows are documents of their
    own, and each keeps its own columns. All columns are read for that, so leave out any that the mix does not need.
    """
    if (
        min(block_words, shard_blocks) < 1
        or min(share, max_epochs, seed, *weights.values()) < 0
    ):
        raise ValueError(
            "Block and shard sizes must be positive, and the other numbers not negative."
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sized = materialize(
        with_copy_numbers(
            docs.select(full_row_key(), F.col("source").cast("string"), size)
        )
    )
    sizes = collect_source_sizes(sized)
    targets = allocate_targets(sizes, weights, share * sum(sizes.values()), max_epochs)

    queued = materialize(
        with_positions(with_queue_numbers(sized, list(sizes)), "queue", "size", seed)
    )
    members = queued.withColumns(
        {
            "doc_id": F.col("doc_key.doc_id"),
            "source_size": array_literal(sizes.values(), "long")[F.col("queue")],
            "target": array_literal(targets.values(), "double")[F.col("queue")],
        }
    )
    quotas = np.array([round(target) for target in targets.values()], np.int64)
    draws = _SamplingPlan(
        np.array(list(sizes.values()), np.int64),
        quotas,
        block_words,
        shard_blocks,
        seed,
    )
    # Unwritten, the slots would pass for as small as the list of shards, and be broadcast at any size.
    slots = materialize(
        docs.sparkSession.range(draws.shards).mapInArrow(draws.slots, _SLOTS_SCHEMA)
    )
    return Mixture(docs, members, _split_into_pieces(members, slots, block_words))


def allocate_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Share ``total`` by weight. A target stops at ``max_epochs`` times its source; the excess is shared anew."""
    weighed = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    left = Fraction(total)
    weight_left = sum(weighed.values())
    for source in sorted(weighed, key=lambda source: sizes[source] / weighed[source]):
        target = min(
            left * weighed[source] / weight_left, Fraction(max_epochs) * sizes[source]
        )
        targets[source] = float(target)
        left = left - target
        weight_left = weight_left - weighed[source]
    return targets


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` that its key selects, without listing it.

    A Feistel network permutes the next power of four, and is applied again until the result is in range.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    walking = np.arange(len(values))
    while len(walking):
        bits = half_bits[walking]
        mask = (np.uint64(1) << bits) - 1
        left = values[walking] >> bits
        right = values[walking] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right ^ mix64(keys[walking] + step)) & mask
            )
        values[walking] = left << bits | right
        walking = walking[values[walking].view(np.int64) >= counts[walking]]
    return values.view(np.int64)


@dataclass(frozen=True)
class _SamplingPlan:
    """The words that each source has and gives, from which any task can work out any shard's slots."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks_per_epoch(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def blocks_due(self) -> np.ndarray:
        epochs, rest = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks_per_epoch - (-rest // self.block_words)

    @property
    def shards(self) -> int:
        return math.ceil(self.blocks_due.sum() / self.shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._slots_of, batch["id"].to_pylist())

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Per source, the blocks that earlier shards draw and those that this one does.

        The shards are halved again and again, and the first half draws from what is due to both. All shards of a
        half repeat the same seeded draw, so they agree without waiting for each other.
        """
        due = self.blocks_due
        earlier = np.zeros_like(due)
        first = 0
        end = self.shards
        while end - first > 1:
            middle = (first + end) // 2
            random = np.random.default_rng([self.seed, first, end])
            drawn = np.zeros_like(due)
            while missing := (middle - first) * self.shard_blocks - drawn.sum():
                drawn = np.minimum(
                    drawn
                    + random.multinomial(missing, (due - drawn) / (due - drawn).sum()),
                    due,
                )
            if shard < middle:
                due, end = drawn, middle
            else:
                earlier = earlier + drawn
                due = due - drawn
                first = middle
        return earlier, due

    def _slots_of(self, shard: int) -> pa.RecordBatch:
        earlier, counts = self._counts(shard)
        queues = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[queues]
        epochs, turns = np.divmod(
            concat_ranges(earlier, counts), self.blocks_per_epoch[queues]
        )

        # A source's short last block keeps the last turn of each pass, so the words before any turn are known.
        blocks = turns.copy()
        full = turns < sizes // self.block_words
        keys = mix64(mix64(mix64(queues) + self.seed) + epochs.astype(np.uint64))
        blocks[full] = permute(turns[full], sizes[full] // self.block_words, keys[full])
        words_left = (
            np.minimum(self.quotas[queues] - epochs * sizes, sizes)
            - turns * self.block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(queues), shard),
                "slot": np.random.default_rng(
                    [self.seed, shard, shard + 1]
                ).permutation(len(queues)),
                "queue": queues.astype(np.int32),
                "epoch": epochs,
                "block": blocks,
                "block_words": np.minimum(words_left, self.block_words),
            }
        )


def _split_into_pieces(
    members: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    blocks = F.expr(
        f"explode(sequence(position div {block_words}, (position + size - 1) div {block_words}))"
    )
    drawn = (
        members.filter("size > 0")
        .withColumn("block", blocks)
        .join(slots, ["queue", "block"])
    )
    block_start = F.col("block") * block_words
    first = F.greatest("position", block_start)
    end = F.least(F.col("position") + F.col("size"), block_start + F.col("block_words"))
    cut = {
        "offset": first - block_start,
        "start": first - F.col("position"),
        "length": end - first,
    }
    return (
        drawn.withColumns(cut)
        .filter("length > 0")
        .drop("block_words", "source_size", "target")
    )

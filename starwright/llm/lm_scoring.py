"""Train a corpus-wide n-gram language model, stored as a sharded Elias-Fano trie, and score documents with it.

The trie is neither pruned nor broadcast; its shard count scales with the corpus. Document groups traverse it one
level at a time. Each group looks up its distinct n-grams in the shards for their contexts, and the returned node ids
become the contexts for the next level. Successors of a frequent context are split across shards to limit skew.

Texts are split on ASCII whitespace with A-Z lowercased. An end token is appended, which also serves as the context
of the first word. Words are identified by a 62-bit hash. The unigram probability is
``(c + 0.5) / (N + 0.5 * (V + 1))``. Higher orders use two-stage smoothing (Zhai and Lafferty, 2002), which requires
only the n-gram count, context count and lower-order probability, so no task needs all of a context's successors.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.arrays import sizes_to_offsets, runs, mix64
from starwright.llm.ngram_trie import TrieLevel
from starwright.llm.parcels import (
    DocumentGroups,
    Inbox,
    MessageBatch,
    response_order,
    make_records,
)
from starwright.sources import files, scratch

# Stored log10 probabilities are quantized to multiples of this step. Code 0 is reserved for unseen n-grams.
QUANTIZATION_STEP = 1 / 16

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_REQUEST_DTYPE = np.dtype([("context", "i8"), ("symbol", "i8")])
_RESPONSE_DTYPE = np.dtype([("node", "i8"), ("count", "i8"), ("code", "u1")])
_NGRAM_COUNT_DTYPE = np.dtype(
    [
        *_REQUEST_DTYPE.descr,
        ("count", "u4"),
        ("context_count", "i8"),
        ("shorter_code", "u1"),
    ]
)

_GROUP_BYTES = 2**22
_SUCCESSORS_PER_SLICE = 2**12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramModel:
    """Trie location and parameters. ``tokens`` and ``vocabulary`` are the total and distinct training token counts."""

    folder: str
    order: int
    shards: int
    prior: float
    background: float
    tokens: int = 0
    vocabulary: int = 0

    def file(self, level: int, shard: int) -> str:
        """Return the file path for one shard of the n-grams of length ``level``."""
        return f"{self.folder}/level-{level}-shard-{shard:08d}.arrow"

    def nodes(self, shard: int, positions: np.ndarray) -> np.ndarray:
        """Convert positions within a shard to 1-based node ids that are unique within a level."""
        return 1 + positions * self.shards + shard

    def word_scores(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probabilities for the given word counts."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))

    def trust(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the interpolation weight for each context count. The lower-order model gets the remaining weight."""
        return (1 - self.background) * context_counts / (context_counts + self.prior)


def train_ngram_model(
    docs: DataFrame,
    order: int = 2,
    *,
    folder: str | None = None,
    prior: float = 100.0,
    background: float = 0.5,
    group_bytes: int = _GROUP_BYTES,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens, including those in duplicate rows, and write the trie.

    ``folder`` must be new and accessible to all executors; if omitted, the model lasts until the application ends.
    ``prior`` is the context count at which the interpolation weight is half its maximum, and ``background`` is the
    minimum lower-order weight. ``group_bytes`` sets how much text a task holds at once and does not affect scores.
    """
    if order < 1 or prior <= 0 or not 0 <= background <= 1:
        raise ValueError(
            "order must be at least 1, prior positive, and background from 0 to 1."
        )
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder or scratch.new_folder(spark))
    if files.exists(spark, f"{folder}/model.json"):
        raise FileExistsError(f"{folder} holds a model already.")
    files.make_folder(spark, folder)
    groups = DocumentGroups(docs, group_bytes)
    model = NgramModel(folder, order, groups.count, prior, background)

    # Clean up shuffle files as soon as each level is written; otherwise they remain until garbage collection.
    previous_cleanup_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        model = _write_unigrams_and_bigrams(groups, model)
        for level in range(3, order + 1):
            ngram_counts_df = groups.send(
                partial(_emit_ngram_counts, model, level),
                _lookup_ngrams(groups, model, level - 1),
            )
            _write_level(groups, model, level, ngram_counts_df).collect()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup_conf)
    files.create_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that ``train_ngram_model`` wrote to ``folder``."""
    folder = files.qualify_path(spark, folder)
    return replace(
        NgramModel(**json.loads(files.read_text(spark, f"{folder}/model.json"))),
        folder=folder,
    )


def score_documents(
    docs: DataFrame, model: NgramModel, group_bytes: int = _GROUP_BYTES
) -> DataFrame:
    """Score the full text of every row, including null ids and duplicate rows.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` (unigram log10 probability),
    ``score`` (log10 probability under the full model) and ``perplexity``. Null or blank text is treated as a single
    end token. A model trained on an empty corpus scores every text as 0.
    """
    groups = DocumentGroups(docs, group_bytes, model.shards)
    scores_df = groups.results(
        partial(_sum_scores, model),
        _lookup_ngrams(groups, model, model.order),
        _SCORES_SCHEMA,
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _lookup_ngrams(
    groups: DocumentGroups, model: NgramModel, num_levels: int
) -> DataFrame | None:
    """Look up each group's n-grams in the first ``num_levels`` trie levels and return the response messages."""
    all_responses_df = None
    for level in range(1, num_levels + 1):
        requests_df = groups.send(
            partial(_emit_lookup_requests, model, level), all_responses_df
        )
        responses_df = groups.answer(
            partial(_emit_lookup_responses, model, level), requests_df
        )
        all_responses_df = (
            responses_df
            if all_responses_df is None
            else groups.delivered(all_responses_df).union(responses_df)
        )
    return all_responses_df


def _write_unigrams_and_bigrams(
    groups: DocumentGroups, model: NgramModel
) -> NgramModel:
    """Write up to the first two trie levels and return the model with its token and vocabulary counts set.

    Both levels are written in one query to reuse the text shuffle. Each group needs node ids for the same words it
    sends counts for, so the shards respond from the count shuffle without a separate round of lookup requests.
    """
    unigrams_df = groups.send(partial(_emit_ngram_counts, model, 1))
    write_stats_df = totals_df = _write_level(groups, model, 1, unigrams_df).toDF(
        "vocabulary", "tokens"
    )
    if model.order > 1:
        responses_df = groups.answer(
            partial(_emit_unigram_responses, model), groups.with_roll_call(unigrams_df)
        )
        bigrams_df = groups.send(
            partial(_emit_bigram_counts, model),
            responses_df.crossJoin(F.broadcast(totals_df)),
        )
        write_stats_df = _write_level(groups, model, 2, bigrams_df).crossJoin(
            F.broadcast(totals_df)
        )
    (stats,) = write_stats_df.collect()
    return replace(model, tokens=stats.tokens, vocabulary=stats.vocabulary)


def _write_level(
    groups: DocumentGroups, model: NgramModel, level: int, ngram_counts_df: DataFrame
) -> DataFrame:
    """Build a lazy query that writes all shards of a level and returns one row of distinct and total n-gram counts."""
    shard_stats_df = groups.receiver_results(
        partial(_build_trie_shard, model, level),
        ngram_counts_df,
        "grams long, seen long",
    )
    return shard_stats_df.agg(F.sum("grams"), F.sum("seen"))


class _TrieTraversal:
    """Traversal state of a group's tokens after applying lookup responses for the first ``num_levels`` trie levels."""

    def __init__(
        self, model: NgramModel, texts: pa.Table, inbox: Inbox, num_levels: int
    ) -> None:
        self._model = model
        self._words, hashes, self.bounds = _tokenize(texts["text"])

        # Index of each token's current-level n-gram in contexts, symbols and context_counts, or -1 if it has none.
        self.gram_of = self._words
        self.contexts = np.zeros(len(hashes), np.int64)
        self.symbols = hashes
        self.context_counts = np.full(len(hashes), model.shards * _SUCCESSORS_PER_SLICE)
        self.scores = self.word_scores = np.zeros(len(self._words))

        for level in range(1, num_levels + 1):
            responses = np.empty(len(self.symbols), _RESPONSE_DTYPE)
            responses.put(
                response_order(self.shards), inbox.read(_RESPONSE_DTYPE, level)[1]
            )
            if level == 1:
                self._word_nodes = responses["node"]
                self.scores = self.word_scores = model.word_scores(responses["count"])[
                    self._words
                ]
            else:
                self._rescore(responses["code"])
            if level < model.order:
                self._descend(responses, level)

    @property
    def known(self) -> np.ndarray:
        """Boolean mask of in-vocabulary tokens."""
        return (self._word_nodes > 0)[self._words]

    @property
    def shards(self) -> np.ndarray:
        """Shard id of each n-gram at the current level."""
        num_slices = (-(-self.context_counts // _SUCCESSORS_PER_SLICE)).astype(
            np.uint64
        )
        return (
            ((mix64(self.contexts) >> 1) + mix64(self.symbols) % num_slices)
            % self._model.shards
        ).view(np.int64)

    def _rescore(self, codes: np.ndarray) -> None:
        codes = np.append(codes, np.uint8(0))[self.gram_of]
        backoffs = np.append(np.log10(1 - self._model.trust(self.context_counts)), 0)
        self.scores = np.where(
            codes > 0, _dequantize_scores(codes), self.scores + backoffs[self.gram_of]
        )

    def _descend(self, responses: np.ndarray, level: int) -> None:
        context_indices = np.roll(self.gram_of, 1)
        if level > 1:
            context_indices[self.bounds[:-1]] = -1
        has_context = np.append(responses["count"] > 0, False)[context_indices]
        packed_keys = (
            context_indices[has_context].astype(np.int64) << 32
            | self._words[has_context]
        )
        self.gram_of = np.full(len(context_indices), -1, np.int32)
        packed_keys, self.gram_of[has_context] = np.unique(
            packed_keys, return_inverse=True
        )
        self.contexts, self.context_counts = (
            responses["node"][packed_keys >> 32],
            responses["count"][packed_keys >> 32],
        )
        self.symbols = self._word_nodes[packed_keys & 0xFFFFFFFF]


def _tokenize(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded token indices, the hashes of the distinct tokens, and per-text token offsets."""
    # Append a space so that splitting yields a trailing empty string, which serves as the end token.
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).combine_chunks())
    )
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, "", " ")
    )
    words = pc.ascii_split_whitespace(terminated)
    encoded = words.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            encoded.dictionary.cast(pa.binary()).to_numpy(False),
        ),
        np.uint64,
    )
    return (
        encoded.indices.to_numpy(),
        (hashes >> 2).view(np.int64),
        sizes_to_offsets(words.value_lengths().to_numpy()),
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(1 - np.rint(scores / QUANTIZATION_STEP), 1, 255).astype(np.uint8)


def _dequantize_scores(codes: np.ndarray) -> np.ndarray:
    return (1.0 - codes) * QUANTIZATION_STEP


def _emit_lookup_requests(
    model: NgramModel, level: int, texts: pa.Table, inbox: Inbox
) -> Iterator[MessageBatch]:
    traversal = _TrieTraversal(model, texts, inbox, level - 1)
    requests = make_records(
        _REQUEST_DTYPE,
        len(traversal.symbols),
        context=traversal.contexts,
        symbol=traversal.symbols,
    )
    yield MessageBatch(traversal.shards, requests)


def _emit_lookup_responses(
    model: NgramModel, level: int, shard: int, inbox: Inbox
) -> Iterator[MessageBatch]:
    group_ids, requests = inbox.read(_REQUEST_DTYPE)
    trie = TrieLevel.open(model.file(level, shard))
    positions = trie.find(requests["context"], requests["symbol"])
    found = positions >= 0
    responses = np.zeros(len(positions), _RESPONSE_DTYPE)
    if level > 1:
        responses["code"][found] = trie.codes[positions[found]]
    if _has_counts(model, level):
        responses["node"][found] = model.nodes(shard, positions[found])
        responses["count"][found] = trie.counts(positions[found])
    yield MessageBatch(group_ids, responses, level)


def _emit_unigram_responses(
    model: NgramModel, shard: int, inbox: Inbox
) -> Iterator[MessageBatch]:
    """Derive the ``_emit_lookup_responses`` output from unigram counts, using the same word order as the built shard."""
    group_ids, partial_counts = inbox.read(_NGRAM_COUNT_DTYPE)
    _, positions = np.unique(partial_counts["symbol"], return_inverse=True)
    counts = np.bincount(positions, weights=partial_counts["count"])
    yield MessageBatch(
        group_ids,
        make_records(
            _RESPONSE_DTYPE,
            len(positions),
            node=model.nodes(shard, positions),
            count=counts[positions],
        ),
        1,
    )


def _has_counts(model: NgramModel, level: int) -> bool:
    return level == 1 or level < model.order


def _emit_ngram_counts(
    model: NgramModel, level: int, texts: pa.Table, inbox: Inbox
) -> Iterator[MessageBatch]:
    traversal = _TrieTraversal(model, texts, inbox, level - 1)
    has_ngram = traversal.gram_of >= 0
    partial_counts = make_records(
        _NGRAM_COUNT_DTYPE,
        len(traversal.symbols),
        context=traversal.contexts,
        symbol=traversal.symbols,
    )
    partial_counts["count"], partial_counts["context_count"] = (
        np.bincount(traversal.gram_of[has_ngram]),
        traversal.context_counts,
    )
    partial_counts["shorter_code"][traversal.gram_of[has_ngram]] = _quantize_scores(
        traversal.scores[has_ngram]
    )
    yield MessageBatch(traversal.shards, partial_counts)


def _emit_bigram_counts(
    model: NgramModel, texts: pa.Table, inbox: Inbox
) -> Iterator[MessageBatch]:
    """Run ``_emit_ngram_counts`` for level 2, reading the model totals from columns on the incoming messages."""
    totals = {name: inbox.parcels[name][0].as_py() for name in ("vocabulary", "tokens")}
    return _emit_ngram_counts(replace(model, **totals), 2, texts, inbox)


def _build_trie_shard(
    model: NgramModel, level: int, shard: int, inbox: Inbox
) -> pa.Table:
    _, partial_counts = inbox.read(_NGRAM_COUNT_DTYPE)
    sort_indices = np.lexsort((partial_counts["symbol"], partial_counts["context"]))
    run_starts, _ = runs(
        partial_counts["context"][sort_indices], partial_counts["symbol"][sort_indices]
    )
    counts = np.add.reduceat(
        partial_counts["count"][sort_indices], run_starts, dtype=np.int64
    )
    ngrams = partial_counts.take(sort_indices[run_starts])

    codes = np.zeros(0, np.uint8)
    if level > 1:
        weights = model.trust(ngrams["context_count"])
        mle_probs = counts / ngrams["context_count"]
        codes = _quantize_scores(
            np.log10(
                weights * mle_probs
                + (1 - weights) * 10 ** _dequantize_scores(ngrams["shorter_code"])
            )
        )
    trie = TrieLevel.of(
        ngrams["context"],
        ngrams["symbol"],
        counts if _has_counts(model, level) else counts[:0],
        codes,
    )
    trie.save(model.file(level, shard))
    return pa.table({"grams": [len(counts)], "seen": [int(counts.sum())]})


def _sum_scores(model: NgramModel, texts: pa.Table, inbox: Inbox) -> pa.Table:
    traversal = _TrieTraversal(model, texts, inbox, model.order)
    doc_starts = traversal.bounds[:-1]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": np.diff(traversal.bounds),
            "n_known": np.add.reduceat(traversal.known, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(traversal.word_scores, doc_starts),
            "score": np.add.reduceat(traversal.scores, doc_starts),
        }
    )

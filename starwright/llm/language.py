"""Language identification: predict the language whose byte-level context tree gives the shortest code length."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.arrays import to_byte_buffer, chunk_slices, iter_byte_ngrams
from starwright.llm.corpus import doc_id
from starwright.llm.ppm import ContextTree

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_CHUNK_BYTES = 2**20

# Case, digits and punctuation carry little signal, so lowercase A-Z and map non-letter ASCII bytes to spaces.
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 2**20
) -> LanguageModel:
    """Train a context tree per ``lang`` on a sample of its ``text``, using contexts of up to ``order`` bytes.

    Whole texts are sampled in hash order until each language reaches ``sample_bytes``. This bounds the size of the
    model, which is sent to every task. Texts are deduplicated, and rows with a null ``lang`` or no letters are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6.")

    def count_ngrams(sample: pa.Table) -> pa.Table:
        all_ngrams = np.concatenate(
            [batch for _, batch in _iter_normalized_ngrams(sample["text"], order)]
        )
        ngrams, counts = np.unique(all_ngrams, return_counts=True)
        return pa.table(
            {
                "lang": pa.repeat(sample["lang"][0], len(ngrams)),
                "gram": ngrams.view(np.int64),
                "n": counts,
            }
        )

    by_language = _sample_training_texts(labelled_df, sample_bytes).groupBy("lang")
    ngram_counts = by_language.applyInArrow(
        count_ngrams, "lang string, gram long, n long"
    ).toArrow()
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts["n"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (0 to 1) and code length in ``bits`` for the full text.

    The score is the posterior probability over all languages plus a raw-byte baseline, so it is also low for text
    in an unknown language. Ties are broken by language name. Returns ``und`` with score 0 if the text is null or
    has no letters, or if the model has no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return _predict_batch(texts, model)

    return F.arrow_udf(predict, "lang_pred string, score double, bits double")(
        F.when(text.rlike(_LETTER_PATTERN), text)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``predict_language`` fields without a shuffle. Keeps null ids and duplicates."""
    return docs.select(
        doc_id(), predict_language(F.col("text"), model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows in ``languages`` (default: all trained ones) that score at least ``min_score``."""
    allowed_langs = list(model.trees if languages is None else languages)
    scored_df = docs.select(
        F.struct("*").alias("row"),
        predict_language(F.col("text"), model).alias("found"),
    )
    return scored_df.filter(
        F.col("found.lang_pred").isin(allowed_langs)
        & (F.col("found.score") >= min_score)
    ).select("row.*")


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        F.col("lang").cast("string"),
        "text",
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53).alias("draw"),
    )
    size = F.octet_length("text")
    totals = (
        valid_df.groupBy("lang")
        .agg(F.sum(size), F.min("draw"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned.")
    if not totals:
        return valid_df.limit(0)

    # Downsample to about twice the sample size first, so the window does not send all of a large language to one task.
    fractions = [
        max(2 * sample_bytes / total_bytes, min_draw)
        for _, total_bytes, min_draw in totals
    ]
    fraction = F.map_from_arrays(F.lit([row.lang for row in totals]), F.lit(fractions))[
        F.col("lang")
    ]
    sampled_df = valid_df.filter(F.col("draw") <= fraction).distinct()
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("lang").orderBy("draw", "text")) - size
    )
    return (
        sampled_df.withColumn("ahead", preceding_bytes)
        .filter(F.col("ahead") < sample_bytes)
        .select("lang", "text")
    )


def _iter_normalized_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and n-grams, one per normalized byte. Spaces are kept only after a letter."""
    data, offsets = to_byte_buffer(texts)
    for chunk in chunk_slices(offsets, _CHUNK_BYTES):
        bounds = offsets[chunk.start : chunk.stop + 1]
        normalized = _NORMALIZATION_TABLE[data[bounds[0] : bounds[-1]]]
        after_letter = np.insert(normalized != _SPACE, 0, False)
        after_letter[bounds - bounds[0]] = False
        keep_mask = (normalized != _SPACE) | after_letter[:-1]
        dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), bounds - bounds[0])
        for row_indices, ngrams in iter_byte_ngrams(
            normalized[keep_mask], bounds - bounds[0] - dropped_before, order + 1
        ):
            yield row_indices + chunk.start, ngrams


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    raw_bits = np.zeros(len(texts))
    bits = np.zeros((max(len(model.trees), 1), len(texts)))
    for row_indices, ngrams in _iter_normalized_ngrams(texts, model.order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        raw_bits += 8 * np.bincount(row_indices, minlength=len(texts))
        for lang_bits, tree in zip(bits, model.trees.values()):
            lang_bits += np.bincount(
                row_indices, tree.code_lengths(unique_ngrams)[ngram_indices], len(texts)
            )

    min_bits = bits.min(axis=0)
    log_normalizer = np.logaddexp2.reduce(
        min_bits - np.vstack([bits, raw_bits]), axis=0
    )
    is_determined = (raw_bits > 0) & bool(model.trees)
    labels = pa.array([*model.trees, UNDETERMINED]).take(
        np.where(is_determined, bits.argmin(axis=0), len(model.trees))
    )
    scores = np.where(is_determined, np.exp2(-log_normalizer), 0.0)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores), pa.array(min_bits)], ["lang_pred", "score", "bits"]
    )

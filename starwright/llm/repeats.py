"""Suffix-array deduplication: remove substrings that occur in an earlier document, keeping the first occurrence.

A window is the first ``min_length`` bytes of a suffix, and its anchor (minimizer) is the lowest hash among its shorter
substrings. Equal windows have equal anchors, so the corpus's suffix array can be built in independent buckets of
anchors. Adjacent windows usually share an anchor and are shuffled together as a single window run.

1. Count the anchors to find those that occur once. Their windows cannot be duplicates, so they are never shuffled.
2. Each document group deduplicates its remaining runs and sends them to their buckets. To avoid skew, the windows of
   a very frequent anchor are partitioned individually, by the hash of all their bytes.
3. Each bucket sorts its suffixes and reports the windows whose longest previous factor covers them.
4. Each group removes those windows from its documents.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starwright.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sliding_uint64,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    runs,
    mix64,
)
from starwright.llm.parcels import DocumentGroups, Inbox, MessageBatch, make_records
from starwright.llm.suffixes import longest_previous_factors

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
_STRETCHES, _VERDICTS = range(2)

# A key is a bucket number followed by a 32-bit tag. Positions are byte offsets into a group's concatenated texts.
_WINDOW_RUN_DTYPE = np.dtype(
    [("key", "i8"), ("start", "i8"), ("windows", "i8"), ("doc_id", "i8")]
)
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u4")])

# The windows from ``start`` inherit the duplicate status of those from ``like``. ``_FULL_MATCH`` marks them all.
_MATCH_DTYPE = np.dtype([("start", "i8"), ("windows", "i8"), ("like", "i8")])
_FULL_MATCH = -1

_WINDOWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class _SearchConfig:
    min_length: int
    buckets: int
    frequent: int

    @property
    def anchor_length(self) -> int:
        return (self.min_length + 1) // 2

    @property
    def most_windows(self) -> int:
        """The maximum number of windows that can contain one occurrence of an anchor."""
        return self.min_length - self.anchor_length + 1

    @property
    def stretch_bytes(self) -> int:
        return self.most_windows + self.min_length - 1

    @property
    def layout(self) -> np.dtype:
        """The dtype of a shuffled run. Equal windows share a ``lane``, so a bucket is sorted in batches of lanes."""
        fields = [("lane", "u1"), ("start", "i8"), ("windows", "i4"), ("doc_id", "i8")]
        return np.dtype([*fields, ("text", "u1", (self.stretch_bytes,))])

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % (self.buckets << 32)).astype(np.int64)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    whole_characters: bool = False,
    group_bytes: int = 2**22,
    frequent: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for every row. Texts of any
    length are processed as UTF-8 bytes, so a span may split a character; null is treated as empty. Matches are found
    in the original input and never cross document boundaries. Rows that share an id, including duplicate rows, are
    not deduplicated against each other, nor is a document against itself. Null ids sort last.

    With ``whole_characters``, partially covered characters are retained, so ``kept`` can be cast to a string.
    ``group_bytes`` is the amount of text a task holds in memory, and ``frequent`` is the count above which an anchor's
    windows are spread over all buckets. Neither affects the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    groups = DocumentGroups(docs, group_bytes)
    config = _SearchConfig(min_length, groups.count, frequent)

    anchor_counts = groups.send(partial(_emit_anchor_counts, config))
    shared_anchors = groups.answer(_emit_shared_anchors, anchor_counts)
    window_runs = groups.send(partial(_emit_window_runs, config), shared_anchors)
    matches = groups.answer(partial(_find_bucket_duplicates, config), window_runs)
    return groups.results(
        partial(_remove_duplicate_spans, config, whole_characters),
        matches,
        _RESULT_SCHEMA,
    )


def _emit_anchor_counts(
    search: _SearchConfig, texts: pa.Table, _: Inbox
) -> Iterator[MessageBatch]:
    keys, counts = np.unique(
        _build_window_runs(search, texts)["key"], return_counts=True
    )
    yield MessageBatch(
        keys >> 32, make_records(_ANCHOR_COUNT_DTYPE, len(keys), tag=keys, count=counts)
    )


def _emit_shared_anchors(_: int, inbox: Inbox) -> Iterator[MessageBatch]:
    groups, anchor_counts = inbox.read(_ANCHOR_COUNT_DTYPE)
    anchor_indices = np.unique(anchor_counts["tag"], return_inverse=True)[1]
    anchor_counts["count"] = np.bincount(anchor_indices, anchor_counts["count"]).clip(
        max=2**32 - 1
    )[anchor_indices]
    is_shared = anchor_counts["count"] > 1
    yield MessageBatch(groups[is_shared], anchor_counts[is_shared])


def _emit_window_runs(
    search: _SearchConfig, texts: pa.Table, inbox: Inbox
) -> Iterator[MessageBatch]:
    buckets, anchor_counts = inbox.read(_ANCHOR_COUNT_DTYPE)
    shared_keys = buckets.astype(np.int64) << 32 | anchor_counts["tag"]
    data = np.pad(to_byte_buffer(texts["text"])[0], (0, search.stretch_bytes))

    window_runs = _build_window_runs(search, texts)
    window_runs, run_matches = _deduplicate_window_runs(
        search, data, window_runs[_isin_sorted(window_runs["key"], shared_keys)]
    )
    is_frequent = _isin_sorted(
        window_runs["key"], shared_keys[anchor_counts["count"] > search.frequent]
    )
    exploded, exploded_matches = _deduplicate_window_runs(
        search, data, _explode_window_runs(search, data, window_runs[is_frequent])
    )

    outgoing = np.concatenate([window_runs[~is_frequent], exploded])
    fields = {name: outgoing[name] for name in ("start", "windows", "doc_id")}
    records = make_records(
        search.layout,
        len(outgoing),
        lane=outgoing["key"],
        text=_extract_run_bytes(search, data, outgoing),
        **fields,
    )
    yield MessageBatch(outgoing["key"] >> 32, records, _STRETCHES)
    # Matches found within the group must also reach its final step, so route them through an arbitrary bucket.
    local_matches = np.concatenate([run_matches, exploded_matches])
    yield MessageBatch(
        np.full(len(local_matches), zlib.crc32(data) % search.buckets),
        local_matches,
        _VERDICTS,
    )


def _find_bucket_duplicates(
    search: _SearchConfig, _: int, inbox: Inbox
) -> Iterator[MessageBatch]:
    groups, window_runs = inbox.read(search.layout, _STRETCHES)
    receivers, matches = (
        [forwarded] for forwarded in inbox.read(_MATCH_DTYPE, _VERDICTS)
    )
    for lanes in chunk_slices(
        sizes_to_offsets(np.bincount(window_runs["lane"], window_runs["windows"])),
        _WINDOWS_PER_BATCH,
    ):
        batch = np.flatnonzero(
            (window_runs["lane"] >= lanes.start) & (window_runs["lane"] < lanes.stop)
        )
        run_indices = np.repeat(batch, window_runs["windows"][batch])
        shifts = concat_ranges(0, window_runs["windows"][batch])
        suffixes = sliding_window_view(window_runs["text"], search.min_length, axis=1)[
            run_indices, shifts
        ]
        is_duplicate = (
            longest_previous_factors(suffixes, window_runs["doc_id"][run_indices])
            >= search.min_length
        )
        run_indices = run_indices[is_duplicate]
        shifts = shifts[is_duplicate]
        first_indices, window_counts = runs(
            run_indices, shifts - np.arange(len(shifts))
        )
        starts = (
            window_runs["start"][run_indices[first_indices]] + shifts[first_indices]
        )
        receivers.append(groups[run_indices[first_indices]])
        matches.append(
            make_records(
                _MATCH_DTYPE,
                len(first_indices),
                start=starts,
                windows=window_counts,
                like=_FULL_MATCH,
            )
        )
    yield MessageBatch(np.concatenate(receivers), np.concatenate(matches))


def _remove_duplicate_spans(
    search: _SearchConfig, whole_characters: bool, texts: pa.Table, inbox: Inbox
) -> pa.Table:
    data, offsets = to_byte_buffer(texts["text"])
    windows = _find_duplicate_windows(len(data), inbox.read(_MATCH_DTYPE)[1])
    rows = np.searchsorted(offsets, windows, "right") - 1
    first_indices, counts = runs(
        rows, np.cumsum(np.diff(windows, prepend=0) > search.min_length)
    )
    rows, starts, ends = (
        rows[first_indices],
        windows[first_indices],
        windows[first_indices + counts - 1] + search.min_length,
    )
    if whole_characters:
        starts, ends = _align_to_utf8_boundaries(data, starts, ends)
    rows, starts, lengths = (
        column[ends > starts] for column in (rows, starts, ends - starts)
    )

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - offsets[rows]), pa.array(lengths)], ["start", "length"]
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
            "kept": to_binary_array(
                np.delete(data, concat_ranges(starts, lengths)),
                offsets - sizes_to_offsets(lengths)[span_offsets],
            ),
        }
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink the spans so that they start and end on UTF-8 character boundaries."""
    bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return (
        bounds[np.searchsorted(bounds, starts)],
        np.append(0, bounds)[np.searchsorted(bounds, ends, "right")],
    )


def _find_duplicate_windows(size: int, matches: np.ndarray) -> np.ndarray:
    is_duplicate = np.zeros(size, bool)
    full_matches = matches[matches["like"] == _FULL_MATCH]
    references = matches[matches["like"] != _FULL_MATCH]
    is_duplicate[concat_ranges(full_matches["start"], full_matches["windows"])] = True
    copies = concat_ranges(references["start"], references["windows"])
    originals = concat_ranges(references["like"], references["windows"])
    # Two passes are needed: a run may reference another run whose individual windows reference others in turn.
    for _ in range(2):
        is_duplicate[copies] = is_duplicate[originals]
    return np.flatnonzero(is_duplicate)


def _build_window_runs(search: _SearchConfig, texts: pa.Table) -> np.ndarray:
    """Group all windows of the texts into runs that share an anchor and a document."""
    data, offsets = to_byte_buffer(texts["text"])
    doc_ids = texts["doc_id"].fill_null(2**63 - 1).to_numpy()
    boundaries = np.concatenate([offsets, offsets - search.min_length + 1])
    batches = [np.zeros(0, _WINDOW_RUN_DTYPE)]
    for start in range(0, len(data) - search.min_length + 1, _WINDOWS_PER_BATCH):
        anchors = _compute_anchors(
            search, data[start : start + _WINDOWS_PER_BATCH + search.min_length - 1]
        )
        is_run_start = np.insert(anchors[1:] != anchors[:-1], 0, True)
        is_run_start[
            boundaries[(boundaries >= start) & (boundaries < start + len(is_run_start))]
            - start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        chunk_counts = -(
            -np.diff(run_starts, append=len(is_run_start)) // search.most_windows
        )
        run_starts = np.repeat(
            run_starts, chunk_counts
        ) + search.most_windows * concat_ranges(0, chunk_counts)

        rows = np.searchsorted(offsets, start + run_starts, "right") - 1
        window_runs = make_records(
            _WINDOW_RUN_DTYPE,
            len(run_starts),
            key=search.keys(anchors[run_starts]),
            start=start + run_starts,
        )
        window_runs["windows"], window_runs["doc_id"] = (
            np.diff(run_starts, append=len(is_run_start)),
            doc_ids[rows],
        )
        batches.append(
            window_runs.compress(
                start + run_starts + search.min_length <= offsets[rows + 1]
            )
        )
    return np.concatenate(batches)


def _compute_anchors(search: _SearchConfig, data: np.ndarray) -> np.ndarray:
    """Return the anchor of every window in the byte buffer."""
    words = sliding_uint64(np.pad(data, (0, 7)))
    hashes = np.zeros(len(data) - search.anchor_length + 1, np.uint64)
    for shift in range(0, search.anchor_length, 8):
        hashes ^= words[shift : shift + len(hashes)] >> 8 * max(
            shift + 8 - search.anchor_length, 0
        )
        hashes ^= hashes >> 32
        hashes *= 0x9E3779B97F4A7C15
    width = 1
    while step := min(width, search.most_windows - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.append(sorted_keys, -1)[np.searchsorted(sorted_keys, keys)] == keys


def _extract_run_bytes(
    search: _SearchConfig, data: np.ndarray, window_runs: np.ndarray
) -> np.ndarray:
    """Return the bytes of each window run as a zero-padded row."""
    masks = (
        np.arange(search.stretch_bytes)
        < np.arange(search.most_windows + 1)[:, None] + search.min_length - 1
    )
    return (
        sliding_window_view(data, search.stretch_bytes)[window_runs["start"]]
        * masks[window_runs["windows"]]
    )


def _explode_window_runs(
    search: _SearchConfig, data: np.ndarray, window_runs: np.ndarray
) -> np.ndarray:
    starts = concat_ranges(window_runs["start"], window_runs["windows"])
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(search.min_length):
        hashes = hashes * 0x100000001B3 + data[starts + shift]
    doc_ids = np.repeat(window_runs["doc_id"], window_runs["windows"])
    return make_records(
        _WINDOW_RUN_DTYPE,
        len(starts),
        key=search.keys(hashes),
        start=starts,
        windows=1,
        doc_id=doc_ids,
    )


def _deduplicate_window_runs(
    search: _SearchConfig, data: np.ndarray, window_runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first run for each distinct text and match records for the rest. Runs must be in document order."""
    lengths = window_runs["windows"] + search.min_length - 1
    packed = _extract_run_bytes(search, data, window_runs)[
        np.arange(search.stretch_bytes) < lengths[:, None]
    ]
    text_codes = (
        to_binary_array(packed, sizes_to_offsets(lengths))
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_indices = np.unique(text_codes, return_index=True)[1][text_codes]
    is_duplicate = first_indices != np.arange(len(window_runs))
    duplicates = window_runs[is_duplicate]
    originals = window_runs[first_indices[is_duplicate]]
    reference_starts = np.where(
        originals["doc_id"] < duplicates["doc_id"], _FULL_MATCH, originals["start"]
    )
    matches = make_records(
        _MATCH_DTYPE,
        len(duplicates),
        start=duplicates["start"],
        windows=duplicates["windows"],
        like=reference_starts,
    )
    return window_runs[~is_duplicate], matches

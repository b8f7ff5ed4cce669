"""NumPy helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_SLIDING_CHUNK_BYTES = 2**19
_ALL_BITS = np.uint64(2**64 - 1)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into a contiguous byte buffer and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer or bytes(8), np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values of any item size and their offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: their cumulative sum with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split items, given by their offsets, into slices that exceed ``chunk_size`` by at most one item."""
    starts, _ = runs(offsets[:-1] // chunk_size)
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read each sliding eight-byte window as a big-endian unsigned integer."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)


def iter_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's row index and the n-gram of up to eight bytes ending at it, packed into an integer.

    Texts are left-padded with 0xFF, which never occurs in UTF-8. The arrays are yielded in chunks of bounded size.
    """
    for start in range(0, len(data), _SLIDING_CHUNK_BYTES):
        stop = min(start + _SLIDING_CHUNK_BYTES, len(data))
        windows = sliding_uint64(
            data[start - 7 : stop] if start else np.pad(data[:stop], (7, 0))
        )
        for position in range(width - 1):
            indices = offsets[:-1] + position
            windows[
                indices[(indices >= start) & (indices < stop)] - start
            ] |= _ALL_BITS << np.uint64(8 * position + 8)
        row_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, stop))
        )
        yield row_indices, windows & (256**width - 1)

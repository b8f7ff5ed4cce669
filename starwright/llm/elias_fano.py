"""Elias-Fano encoding of sorted integers, with random access and search without decompression.

Each value takes about ``2 + log2(max_value / count)`` bits. The low bits are bit-packed. The high bits are
unary-coded in a bit vector, where the ``i``-th value sets bit ``high + i``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starwright.llm.arrays import sizes_to_offsets

# A packed value must fit in a single eight-byte read, whatever its bit offset within the first byte.
_MAX_LOW_BITS = 56

# Lookup table from each byte value to the positions of its set bits, lowest first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of non-negative integers. The byte arrays may be memory-mapped."""

    low_bits: int
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array of non-negative integers."""
        max_value = int(values.max(initial=0))
        low_bits = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        lower = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little"),
            bitorder="little",
        )
        upper = np.zeros((max_value >> low_bits) + len(values) + 1, bool)
        upper[(values >> low_bits) + np.arange(len(values))] = True
        return cls(
            low_bits, np.pad(lower, (0, 8)), np.packbits(upper, bitorder="little")
        )

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(True, indices) - indices) << self.low_bits | self._low(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        values, inverse = np.unique(values, return_inverse=True)
        highs = values >> self.low_bits
        lows = values & ((1 << self.low_bits) - 1)
        indices = self._count_below(highs)
        bucket_ends = self._count_below(highs + 1)
        upper_bounds = bucket_ends.copy()
        active = np.flatnonzero(indices < upper_bounds)
        while len(active):
            midpoints = (indices[active] + upper_bounds[active]) >> 1
            too_low = self._low(midpoints) < lows[active]
            indices[active[too_low]] = midpoints[too_low] + 1
            upper_bounds[active[~too_low]] = midpoints[~too_low]
            active = active[indices[active] < upper_bounds[active]]
        is_match = (indices < bucket_ends) & (self._low(indices) == lows)
        return indices[inverse], is_match[inverse]

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.upper))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(~self.upper))

    def _select(self, ones: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the bit vector position of the 1 bit of each rank, or of the 0 bit if ``ones`` is false."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        byte_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[
                self.upper[byte_idx] if ones else ~self.upper[byte_idx],
                ranks - prefix_counts[byte_idx],
            ]
        )

    def _count_below(self, highs: np.ndarray) -> np.ndarray:
        """Count the elements whose high bits are less than each value in ``highs``."""
        ranks = np.clip(highs - 1, 0, self._zeros_before[-1] - 1)
        return np.where(highs > 0, self._select(False, ranks) - ranks, 0)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.lower) - 7, "<i8", self.lower, strides=(1,))
        bit_offsets = indices * self.low_bits
        return words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << self.low_bits) - 1)

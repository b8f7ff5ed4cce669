"""Code lengths of bytes under prediction by partial matching, with escape method C and exclusion (Moffat, 1990).

An n-gram is a context followed by one byte, packed into an integer with that byte least significant.
"""

from dataclasses import dataclass

import numpy as np

# Code lengths are rounded to a multiple of this many bits, so their sums are exact regardless of summation order.
_RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class _ContextLevel:
    """The contexts of one length and the n-grams observed in them, both sorted."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


class ContextTree:
    """A static PPM model of one language, covering every context length from 0 to ``order``."""

    def __init__(
        self, max_order_grams: np.ndarray, max_order_counts: np.ndarray, order: int
    ) -> None:
        self._depths: list[_ContextLevel] = []
        backoff_counts = backoff_totals = np.zeros(0)
        for length in range(order + 1):
            grams, gram_indexes = np.unique(
                _last_bytes(max_order_grams, length + 1), return_inverse=True
            )
            counts = np.bincount(gram_indexes, max_order_counts)
            contexts, context_indexes, escapes = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indexes, counts) + escapes

            # After an escape, this context's bytes are excluded from the shorter context, so renormalize the rest.
            if self._depths:
                backoff_level = self._depths[-1]
                excluded = backoff_counts[
                    np.searchsorted(backoff_level.grams, _last_bytes(grams, length))
                ]
                available = backoff_totals[
                    np.searchsorted(
                        backoff_level.contexts, _last_bytes(contexts, length - 1)
                    )
                ]
                remaining_mass = 1 - np.bincount(context_indexes, excluded) / available
            else:
                remaining_mass = 1 - escapes / 256

            escape_bits = _code_lengths(escapes / totals / remaining_mass)
            self._depths.append(
                _ContextLevel(
                    contexts,
                    escape_bits,
                    grams,
                    _code_lengths(counts / totals[context_indexes]),
                )
            )
            backoff_counts, backoff_totals = counts, totals

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte, including escapes to the longest context predicting it."""
        bits = np.full(len(grams), 8.0)
        for length, level in enumerate(self._depths):
            suffixes = _last_bytes(grams, length + 1)
            backoff_bits = bits + _lookup_sorted(
                level.contexts, level.escape_bits, suffixes >> 8, 0.0
            )
            bits = _lookup_sorted(level.grams, level.gram_bits, suffixes, backoff_bits)
        return bits


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (256**count - 1)


def _code_lengths(probabilities: np.ndarray) -> np.ndarray:
    return np.round(-np.log2(probabilities) / _RESOLUTION) * _RESOLUTION


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    indexes = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indexes] == query_keys, values[indexes], default)

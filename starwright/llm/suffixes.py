"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008).

Among the suffixes that start earlier in a corpus, the one with the longest common prefix with a given suffix is one
of two candidates: the nearest such suffix before it in the suffix array, or the nearest one after it.
"""

import numpy as np


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with any suffix at a strictly smaller position.

    ``suffixes`` is a byte matrix with one suffix per row, truncated to the maximum length of interest.
    """
    count, max_length = suffixes.shape
    suffix_array = np.argsort(
        np.ascontiguousarray(suffixes).view(f"S{max_length}").reshape(-1)
    )
    suffixes = suffixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]
    factors = np.zeros(count, np.int64)
    for neighbours in (previous_smaller(positions), next_smaller(positions)):
        mismatches = np.ones((count, max_length + 1), bool)
        np.not_equal(
            suffixes, suffixes.take(neighbours, axis=0), out=mismatches[:, :max_length]
        )
        np.maximum(
            factors, mismatches.argmax(axis=1), out=factors, where=neighbours >= 0
        )
    in_input_order = np.empty_like(factors)
    in_input_order[suffix_array] = factors
    return in_input_order


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value before each value, or -1 if there is none.

    All queries ascend a min segment tree together until a left sibling holds a smaller value, then descend into it.
    """
    tree = [values]
    while len(tree[-1]) > 1:
        tree.append(np.minimum(tree[-1][:-1:2], tree[-1][1::2]))
    result = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, minima in enumerate(tree):
        nodes = pending >> height
        has_smaller_sibling = (nodes & 1).astype(bool) & (
            minima[nodes - 1] < values[pending]
        )
        resolved = pending[has_smaller_sibling]
        nodes = nodes[has_smaller_sibling] - 1
        bounds = values[resolved]
        for level in reversed(tree[:height]):
            nodes = 2 * nodes + (level[2 * nodes + 1] < bounds)
        result[resolved] = nodes
        pending = pending[~has_smaller_sibling]
    return result


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value after each value, or -1 if there is none."""
    reversed_indices = previous_smaller(values[::-1].copy())[::-1]
    return np.where(reversed_indices < 0, -1, len(values) - 1 - reversed_indices)

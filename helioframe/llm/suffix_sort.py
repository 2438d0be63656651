"""Merge sort of suffixes, using polynomial prefix hashes for comparisons.

A binary search over the prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next byte orders
them, so a comparison takes logarithmic time regardless of the LCP length. The sort is vectorized across buckets.
"""

from itertools import accumulate, count

import numpy as np

from helioframe.llm.words import positions_in_runs

_PRIME = 2**31 - 1
_FIRST_BASE = 1_103_515_245


def sort_suffixes(
    suffixes: np.ndarray, bucket_sizes: np.ndarray, first_base: int = _FIRST_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each bucket and each entry's LCP length with the previous entry.

    ``suffixes`` has one row of bytes per suffix, grouped by bucket. The first entry of a bucket has an LCP of -1.
    The result is verified against the raw bytes. If a hash collision has corrupted it, the sort is retried with
    another base.
    """
    non_first = np.flatnonzero(positions_in_runs(bucket_sizes) > 0)
    for base in count(first_base):
        hashes = _prefix_hashes(suffixes, base)
        order = _merge_sort(suffixes, hashes, bucket_sizes)
        lcp = np.full(len(order), -1)
        lcp[non_first] = _common_prefix_lengths(
            hashes, order[non_first - 1], order[non_first]
        )
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and _is_valid_order_and_lcp(
            suffixes[order[non_first - 1]], suffixes[order[non_first]], lcp[non_first]
        ):
            return order, lcp


def _prefix_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    """Hash the first ``k + 1`` bytes into column ``k``. Equal sums imply equal polynomial hashes modulo the prime."""
    powers = accumulate(
        range(suffixes.shape[1] - 1), lambda power, _: power * base % _PRIME, initial=1
    )
    terms = suffixes * np.fromiter(powers, np.int64)
    return np.cumsum(terms, axis=1, out=terms)


def _common_prefix_lengths(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    width = hashes.shape[1]
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(width.bit_length())):
        candidate = np.minimum(lcp + (1 << bit), width)
        lcp = np.where(
            hashes[left, candidate - 1] == hashes[right, candidate - 1], candidate, lcp
        )
    return lcp


def _precedes(
    suffixes: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each ``left`` suffix sorts before its ``right`` counterpart, breaking ties by row index."""
    column = np.minimum(
        _common_prefix_lengths(hashes, left, right), suffixes.shape[1] - 1
    )
    left_bytes = suffixes[left, column]
    right_bytes = suffixes[right, column]
    return np.where(left_bytes == right_bytes, left < right, left_bytes < right_bytes)


def _merge_sort(
    suffixes: np.ndarray, hashes: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Merge sort each bucket bottom-up, offsetting each entry's position in its run by its rank in the other run."""
    order = np.arange(len(suffixes))
    positions = positions_in_runs(bucket_sizes)
    bucket_ends = order - positions + np.repeat(bucket_sizes, bucket_sizes)
    for level in range(int(bucket_sizes.max(initial=1) - 1).bit_length()):
        run_size = 1 << level
        pair_starts = np.arange(len(order)) - positions % (2 * run_size)
        merge_idx = np.flatnonzero(pair_starts + run_size < bucket_ends)
        other_starts = pair_starts[merge_idx] + np.where(
            positions[merge_idx] & run_size, 0, run_size
        )
        low = other_starts.copy()
        high = np.minimum(other_starts + run_size, bucket_ends[merge_idx])
        while len(active_idx := np.flatnonzero(low < high)):
            middle = (low[active_idx] + high[active_idx]) // 2
            is_before = _precedes(
                suffixes, hashes, order[middle], order[merge_idx[active_idx]]
            )
            low[active_idx[is_before]] = middle[is_before] + 1
            high[active_idx[~is_before]] = middle[~is_before]
        order[
            pair_starts[merge_idx]
            + positions[merge_idx] % run_size
            + low
            - other_starts
        ] = order[merge_idx]
    return order


def _is_valid_order_and_lcp(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    """Return whether adjacent suffixes are in sorted order and have exactly the given LCP lengths."""
    differs = previous != current
    rows = np.arange(len(lcp))
    first_diff = differs.argmax(axis=1)
    actual_lcp = np.where(differs[rows, first_diff], first_diff, previous.shape[1])
    return bool(
        (actual_lcp == lcp).all()
        and (previous[rows, first_diff] <= current[rows, first_diff]).all()
    )

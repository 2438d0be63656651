"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The problem size depends only on the window size, not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_LENGTH_BUCKETS = 256


class PackingStrategy(NamedTuple):
    """A sequence layout used ``repeats`` times: chunks as ``(length, count)`` pairs, plus ``free`` padding tokens."""

    free: int
    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> list[PackingStrategy]:
    """Return packing strategies with exactly one slot per chunk in ``histogram``, which maps lengths to chunk counts.

    Lengths are rounded up into at most ``MAX_LENGTH_BUCKETS`` buckets. Least squares finds a repeat count for each
    combination of up to ``depth`` buckets that fills the window. The counts are rounded, and the slots are filled
    with actual chunk lengths while available. Remaining chunks are packed using best-fit decreasing.
    """
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"Every piece must have 1 to {window} tokens.")
    bucket_width = math.ceil(window / MAX_LENGTH_BUCKETS)
    num_buckets = window // bucket_width
    remaining = Counter(histogram)
    buckets = [
        range(size * bucket_width, (size - 1) * bucket_width, -1)
        for size in range(num_buckets + 1)
    ]
    bucket_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets], float
    )

    combinations = np.array(list(enumerate_exact_packings(num_buckets, depth)))
    strategies: list[PackingStrategy] = []
    for combination_index, repeats in sorted(
        solve_repeat_counts(combinations, bucket_counts).items(),
        key=lambda entry: -entry[1],
    ):
        required_buckets = [
            buckets[size] for size in combinations[combination_index] if size
        ]
        strategies.extend(
            _allocate_chunks(required_buckets, round(repeats), remaining, window)
        )
    return _pack_remainder(sorted(strategies), remaining, window)


def enumerate_exact_packings(
    total: int, depth: int, min_size: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield all non-decreasing tuples of ``depth`` sizes that sum to ``total``. A size of 0 marks an unused slot."""
    if depth == 1:
        yield (total,)
        return
    for size in range(min_size, total // depth + 1):
        for rest in enumerate_exact_packings(total - size, depth - 1, size):
            yield (size, *rest)


def solve_repeat_counts(
    combinations: np.ndarray, bucket_counts: np.ndarray
) -> dict[int, float]:
    """Find non-negative repeat counts that best fit ``bucket_counts``, using the Lawson-Hanson active set method.

    Only active combinations are returned, keyed by row index. Their number never exceeds the number of buckets.
    """
    active, repeats = np.zeros(0, int), np.zeros(0)
    active_matrix = np.zeros((len(bucket_counts), 0))
    tolerance = 1e-7 * max(bucket_counts.max(), 1)
    error = math.inf
    while True:
        residual = bucket_counts - active_matrix @ repeats
        gains = residual[combinations].sum(axis=1)
        best_index = gains.argmax()
        if gains[best_index] <= tolerance or residual @ residual >= error:
            return dict(zip(active.tolist(), repeats.tolist(), strict=True))
        error = residual @ residual
        new_column = np.bincount(
            combinations[best_index][combinations[best_index] > 0],
            minlength=len(bucket_counts),
        )
        active = np.append(active, best_index)
        repeats = np.append(repeats, 0)
        active_matrix = np.column_stack([active_matrix, new_column])
        while (
            solution := np.linalg.solve(
                active_matrix.T @ active_matrix, active_matrix.T @ bucket_counts
            )
        ).min() < 0:
            negative_indices = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative_indices] / (
                repeats[negative_indices] - solution[negative_indices]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            keep_mask = np.arange(len(active)) != negative_indices[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            active_matrix = active_matrix[:, keep_mask]
        repeats = solution


def _allocate_chunks(
    buckets: list[range], repeats: int, remaining: Counter[int], window: int
) -> Iterator[PackingStrategy]:
    """Fill up to ``repeats`` sequences with each bucket's longest available chunks, updating ``remaining`` in place."""
    while repeats:
        contents: Counter[int] = Counter()
        for lengths in buckets:
            length = next(
                (length for length in lengths if remaining[length] > contents[length]),
                None,
            )
            if length is None:
                return
            contents[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in contents.items())
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in contents.items()}
        )
        repeats -= num_sequences
        yield PackingStrategy(
            window - sum(contents.elements()), tuple(contents.items()), num_sequences
        )


def _pack_remainder(
    strategies: list[PackingStrategy], remaining: Counter[int], window: int
) -> list[PackingStrategy]:
    """Apply best-fit decreasing to batches of identical sequences, keeping ``strategies`` sorted by free capacity."""
    for length, num_chunks in sorted(remaining.items(), reverse=True):
        while num_chunks:
            best_fit_index = bisect_left(
                strategies, length, key=lambda strategy: strategy.free
            )
            best_fit = (
                strategies.pop(best_fit_index)
                if best_fit_index < len(strategies)
                else PackingStrategy(window, (), num_chunks)
            )
            count = min(best_fit.free // length, num_chunks)
            num_sequences = min(best_fit.repeats, num_chunks // count)
            insort(
                strategies,
                PackingStrategy(
                    best_fit.free - count * length,
                    (*best_fit.contents, (length, count)),
                    num_sequences,
                ),
            )
            if best_fit.contents and num_sequences < best_fit.repeats:
                insort(
                    strategies,
                    best_fit._replace(repeats=best_fit.repeats - num_sequences),
                )
            num_chunks -= count * num_sequences
    return strategies

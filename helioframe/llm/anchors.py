"""Select anchors: the small subset of a text's suffixes that must be sorted to find all repeated windows.

A window's anchor is the start position of its n-gram with the minimum hash (winnowing; Schleimer et al., 2003).
It depends only on the window's bytes, so identical windows have the same anchor at the same relative offset.
Consecutive windows usually share an anchor, and a run of such windows forms a *segment*.
"""

from collections.abc import Iterator

import numpy as np

_CHUNK_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


def count_anchor_positions(window: int) -> int:
    """Return the number of candidate anchor positions in a window. The n-gram size is a third of the window."""
    return window - max(window // 3, 1) + 1


class SegmentFinder:
    """Finds text segments, processing the input in fixed-size chunks regardless of text length."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.choices = count_anchor_positions(window)
        self.powers = np.cumprod(np.full(_CHUNK_SIZE + window, _HASH_BASE, np.uint64))
        self.inverse_powers = (
            np.cumprod(
                np.full(_CHUNK_SIZE + window, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
            * self.powers[:1]
        )

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the segments of the texts ``data[offsets[i]:offsets[i + 1]]`` as columnar batches.

        ``text`` is the text index, ``start`` and ``size`` are the segment's byte range within that text, ``lead``
        is the anchor's offset from ``start``, and ``anchor`` is the hash of the anchor n-gram. In a periodic run
        such as "ha ha ha ...", the same segment repeats consecutively. Only the first occurrence is emitted, with
        the run's length in bytes in ``echo``.
        """
        for chunk_start in range(0, len(data) - self.window + 1, _CHUNK_SIZE):
            chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + self.window - 1]
            prefix_sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(chunk * self.powers[: len(chunk)])]
            )
            ngram_size = self.window - self.choices + 1
            ngram_hashes = (
                prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
            ) * self.inverse_powers[: len(prefix_sums) - ngram_size]
            anchors = self._smallest_places(ngram_hashes)

            local_offsets = (
                offsets[
                    np.searchsorted(offsets, chunk_start) : np.searchsorted(
                        offsets, chunk_start + len(chunk)
                    )
                ]
                - chunk_start
            )
            boundaries = np.concatenate(
                [[0, len(anchors)], local_offsets, local_offsets - self.window + 1]
            ).clip(0, len(anchors))
            split_points = np.union1d(
                np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, boundaries
            )
            starts = split_points[:-1]
            sizes = np.diff(split_points) + self.window - 1
            text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + sizes <= offsets[text_indices + 1]
            starts = starts[in_bounds]
            sizes = sizes[in_bounds]
            text_indices = text_indices[in_bounds]

            anchor_positions = (anchors[starts] & _POSITION_MASK).astype(np.int64)
            keep_mask, run_lengths = self._fold_echoes(
                chunk, prefix_sums, starts, sizes, text_indices
            )
            columns = {
                "text": text_indices,
                "start": chunk_start + starts - offsets[text_indices],
                "size": sizes,
                "lead": anchor_positions - starts,
                "anchor": ngram_hashes[anchor_positions].view(np.int64),
                "echo": run_lengths,
            }
            yield {name: column[keep_mask] for name, column in columns.items()}

    def _smallest_places(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return each window's leftmost minimum-hash n-gram, packed as hash (high 32 bits) and position (low 32)."""
        minima = (ngram_hashes & ~_POSITION_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            shift = min(width, self.choices - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width += shift
        return minima

    def _fold_echoes(
        self,
        chunk: np.ndarray,
        prefix_sums: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        text_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = (
            prefix_sums[starts + sizes] - prefix_sums[starts]
        ) * self.inverse_powers[starts]
        is_repeat = (
            (hashes[1:] == hashes[:-1])
            & (sizes[1:] == sizes[:-1])
            & (text_indices[1:] == text_indices[:-1])
        )
        keep_mask = np.ones(len(starts), bool)
        run_lengths = np.zeros(len(starts), np.int64)
        for first, last in np.flatnonzero(
            np.diff(is_repeat, prepend=False, append=False)
        ).reshape(-1, 2):
            run_bytes = chunk[starts[first] : starts[last] + sizes[last]]
            period = starts[first + 1] - starts[first]
            if np.array_equal(run_bytes[period:], run_bytes[:-period]):
                keep_mask[first + 1 : last + 1] = False
                run_lengths[first] = len(run_bytes)
        return keep_mask, run_lengths

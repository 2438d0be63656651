"""Inverted index of benchmark items, with batched block-max WAND search (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from helioframe.llm.words import sizes_to_offsets, positions_in_runs

BLOCK_POSTINGS = 8

# Maximum fraction of the threshold contributed by an item's most frequent terms, which are assumed to match.
_CREDIT = 0.5
_NEARLY_ONE = 1 - 1e-9
_CURSOR_CELLS = 1 << 16


class ItemIndex:
    """Finds all items whose weights for a passage's terms sum to at least ``threshold``.

    Passages are long queries whose frequent terms would force the search to visit every item. Each item's most
    frequent terms are therefore assumed to match and omitted from the posting lists, and the other weights are scaled
    so that the remaining threshold is 1. This can only add false positives, which are filtered out using ``score``.
    """

    def __init__(
        self,
        terms: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        term_count: int,
        threshold: float,
    ) -> None:
        self.terms = terms
        self.weights = weights
        self.item_count = len(terms)
        doc_freqs = np.bincount(np.concatenate(terms), minlength=term_count)
        # Each posting list ends with a sentinel past the last item. An extra sentinel-only list pads short queries.
        postings = [
            (
                self._keys(np.arange(term_count + 1), self.item_count),
                np.zeros(term_count + 1),
            )
        ]
        for item, (item_terms, item_weights) in enumerate(
            zip(terms, weights, strict=True)
        ):
            freq_order = np.argsort(-doc_freqs[item_terms], kind="stable")
            is_pruned = np.cumsum(item_weights[freq_order]) <= _CREDIT * threshold
            remaining_threshold = threshold - item_weights[freq_order[is_pruned]].sum()
            indexed = freq_order[~is_pruned]
            postings.append(
                (
                    self._keys(item_terms[indexed], item),
                    item_weights[indexed] / remaining_threshold,
                )
            )

        keys, scores = (
            np.concatenate(column) for column in zip(*postings, strict=True)
        )
        order = np.argsort(keys)
        self.keys, self.gains = keys[order], scores[order]
        self.posting_terms, self.items = np.divmod(self.keys, self.item_count + 1)
        list_lengths = np.bincount(self.posting_terms)
        self.list_starts = sizes_to_offsets(list_lengths)[:-1]
        self.is_listed = list_lengths > 1
        self.list_max = np.repeat(
            np.maximum.reduceat(self.gains, self.list_starts), list_lengths
        )
        block_starts = np.flatnonzero(
            positions_in_runs(list_lengths) % BLOCK_POSTINGS == 0
        )
        block_sizes = np.diff(block_starts, append=len(self.keys))
        self.block_max = np.repeat(
            np.maximum.reduceat(self.gains, block_starts), block_sizes
        )
        self.block_last = np.repeat(
            self.items[block_starts + block_sizes - 1], block_sizes
        )

    def score(self, item: int, passage_terms: np.ndarray) -> float:
        """Return the exact score of an item against a passage."""
        return float(self.weights[item][np.isin(self.terms[item], passage_terms)].sum())

    def candidates(
        self, passages: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return ``(passage, item)`` pairs that may reach the threshold, given each indexed word's passage and term."""
        list_count = len(self.list_starts)
        pairs = np.sort(passages * list_count + terms)
        passages, terms = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], list_count)
        query_lengths = np.bincount(passages)
        query_offsets = sizes_to_offsets(query_lengths)

        matches: list[tuple[int, int]] = []
        pending = np.argsort(-query_lengths, kind="stable")[
            : np.count_nonzero(query_lengths)
        ]
        while len(pending):
            columns = np.arange(query_lengths[pending[0]])
            batch, pending = np.split(pending, [max(_CURSOR_CELLS // len(columns), 1)])
            queries = terms.take(query_offsets[batch, None] + columns, mode="clip")
            queries[columns >= query_lengths[batch, None]] = list_count - 1
            matches.extend(self._search(batch, self.list_starts[queries]))
        return matches

    def _search(
        self, passages: np.ndarray, cursors: np.ndarray
    ) -> list[tuple[int, int]]:
        """Advance one row of cursors per passage in lockstep until no row can reach the threshold."""
        matches: list[tuple[int, int]] = []
        while len(passages):
            # The pivot is the first item at which the cumulative per-list maximum scores reach the threshold.
            packed = np.sort(self.items[cursors] << 32 | cursors, axis=1)
            items, cursors = packed >> 32, packed & 0xFFFFFFFF
            meets_threshold = np.cumsum(self.list_max[cursors], axis=1) >= _NEARLY_ONE
            pivots = np.take_along_axis(
                items, meets_threshold.argmax(axis=1)[:, None], axis=1
            )
            active = meets_threshold[:, -1] & (pivots[:, 0] < self.item_count)
            passages = passages[active]
            items = items[active]
            cursors = cursors[active]
            pivots = pivots[active]

            up_to_pivot = items <= pivots
            self._seek(cursors, pivots)
            may_match = (self.block_max[cursors] * up_to_pivot).sum(
                axis=1
            ) >= _NEARLY_ONE
            to_score = cursors[may_match]
            hit = (
                self.gains[to_score] * (self.items[to_score] == pivots[may_match])
            ).sum(axis=1) >= _NEARLY_ONE
            matches.extend(
                zip(
                    passages[may_match][hit].tolist(),
                    pivots[may_match, 0][hit].tolist(),
                    strict=True,
                )
            )

            # If the block-max bound is below the threshold, no item can match until a block ends or another list joins.
            skip_to = np.where(up_to_pivot, self.block_last[cursors] + 1, items).min(
                axis=1, keepdims=True
            )
            self._seek(
                cursors,
                np.where(
                    may_match[:, None], pivots + 1, np.minimum(skip_to, self.item_count)
                ),
            )
        return matches

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> None:
        """Advance each cursor to the first posting in its list at or after its row's target item."""
        rows, columns = np.nonzero(self.items[cursors] < targets)
        target_keys = self._keys(
            self.posting_terms[cursors[rows, columns]], targets[rows, 0]
        )
        cursors[rows, columns] = np.searchsorted(self.keys, target_keys)

    def _keys(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return terms.astype(np.int64) * (self.item_count + 1) + items

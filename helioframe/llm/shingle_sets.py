"""Executor-side steps of the Jaccard join: building shingle sets and comparing pairs of blocks."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from helioframe.llm.words import (
    sizes_to_offsets,
    iter_text_batches,
    hash_ngrams,
    hash_words,
    split_words,
)

_MAX_BITMAP_CELLS = 1 << 21


def shingle_set(
    text: Column, ngram_size: int, sample_fraction: Fraction = Fraction(1)
) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``set_key``, and ``shingles`` as sorted 64-bit hashes.

    A shingle is ``ngram_size`` consecutive ASCII-lowercased words, or all words of a shorter text. Only shingles
    in the lowest ``sample_fraction`` of the hash range are listed; the size and key cover the full set.
    """
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    @F.arrow_udf("size long, set_key binary, shingles array<long>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_shingle_sets(batch, ngram_size, max_hash)
                for batch in iter_text_batches(texts)
            ]
        )

    return shingle_udf(text)


def compare_blocks(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link sets across two blocks, or within one, whose exact Jaccard similarity is at least ``threshold``.

    Returns one row per linked ``node`` instead of an edge list. ``links`` is the number of documents it matches in
    this tile, and ``root`` is the smallest node in its connected component within the tile.
    """
    tile = tile.sort_by("node")
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "size", "copies")
    )
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == tile["low_block"][0].as_py())
    right = np.flatnonzero(blocks == tile["high_block"][0].as_py())

    intersection = _intersection_sizes(
        tile["shingles"].combine_chunks().flatten().to_numpy(), sizes, left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    mask = adjacency.any(axis=1)
    return pa.table(
        {
            "node": nodes[mask],
            "root": nodes[_find_roots(adjacency)[mask]],
            "links": (adjacency @ copies)[mask],
        }
    )


def _build_shingle_sets(
    texts: pa.Array, ngram_size: int, max_hash: int
) -> pa.StructArray:
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[words.codes]
    ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
    sizes, keys, samples = [], [], []
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        if end - start >= ngram_size:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            shingles = sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            shingles = hash_ngrams(word_hashes[start:end], max(end - start, 1)).view(
                np.int64
            )
        sizes.append(len(shingles))
        keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        samples.append(shingles[: shingles.searchsorted(max_hash, "right")])
    offsets = pa.array(
        sizes_to_offsets([len(sample) for sample in samples]), pa.int32()
    )
    fields = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())]
    shingle_lists = pa.ListArray.from_arrays(
        offsets, np.concatenate([ngram_hashes[:0], *samples])
    )
    return pa.StructArray.from_arrays(
        [*fields, shingle_lists], ["size", "set_key", "shingles"]
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying bitmap matrices, one chunk of shingles at a time."""
    order = np.argsort(shingles, kind="stable")
    equals_previous = np.concatenate(
        [[False], shingles[order[1:]] == shingles[order[:-1]], [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    column_idx = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(_MAX_BITMAP_CELLS // len(sizes), 1)
    for chunk_start in range(0, column_idx.max(initial=-1) + 1, chunk_size):
        start, end = np.searchsorted(
            column_idx, [chunk_start, chunk_start + chunk_size]
        )
        bitmaps = np.zeros(
            (len(sizes), column_idx[end - 1] - chunk_start + 1), np.float32
        )
        bitmaps[set_idx[start:end], column_idx[start:end] - chunk_start] = 1
        intersection += (bitmaps[left] @ bitmaps[right].T).astype(np.int64)
    return intersection


def _find_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots

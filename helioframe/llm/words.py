"""Dictionary encoding of tokenized text batches, so that a task processes each distinct word only once."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def without_empty(self) -> "Words":
        """Return a copy with empty words removed."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.codes]
        )
        return Words(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )


def iter_text_batches(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts. A batch exceeds ``max_bytes`` by at most the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_indices = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in zip(
        [0, *split_indices], [*split_indices, len(texts)], strict=True
    ):
        yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on runs of ASCII whitespace (space, tab, LF, VT, FF and CR). Texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    ).without_empty()


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove non-alphanumeric characters."""
    lowercased = pc.utf8_lower(words)
    non_alnum_mask = pc.invert(pc.utf8_is_alnum(lowercased))
    return pc.replace_with_mask(
        lowercased,
        non_alnum_mask,
        pc.replace_substring_regex(
            lowercased.filter(non_alnum_mask), r"[^\pL\pN]+", ""
        ),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``ngram_size`` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: ``0 .. size - 1`` for each size, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)

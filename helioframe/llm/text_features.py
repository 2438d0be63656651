"""Document-level binary text features, built with feature hashing.

A *term* is a word with case and punctuation removed, or a short prefix of it that approximates its stem. Each term
has a presence feature, so that a few abusive words carry the same weight in long and short texts, and a second
feature that is set if the term is frequent in the text. Additional features indicate which thresholds the ratios of
unusual word shapes and repeated words reach.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from helioframe.llm.words import Words, normalize_words, hash_words, split_words

_TERM_BITS = 23
_STEM_LENGTHS = (4, 5, 6, 7)
# A term is frequent if it occurs more than once, and at least once per this many words.
_HIGH_FREQUENCY_THRESHOLD = 250
_NUM_WORD_SHAPES = 16
_RATIO_THRESHOLDS = np.array([0.05, 0.1, 0.2, 0.4, 0.6, 0.8])
# Added to each ratio's denominator so that very short texts don't reach a high threshold by chance.
_SMOOTHING_WORDS = 5

FEATURE_COUNT = 2**_TERM_BITS + (_NUM_WORD_SHAPES + 2) * len(_RATIO_THRESHOLDS)


def extract_text_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active features in sparse coordinate form, as arrays of text indices and feature indices.

    If a ``wanted`` feature mask is given, terms with no feature in the mask are skipped.
    """
    words = split_words(texts)
    normalized = normalize_words(words.vocabulary)
    text_idx = words.owners()
    lengths = np.diff(words.bounds)
    indices_by_length = {
        length: _hash_feature_indices(normalized, length)
        for length in (0, *_STEM_LENGTHS)
    }
    occurrences = []
    for stem_length, feature_idx in indices_by_length.items():
        term_mask = pc.utf8_length(normalized).to_numpy() >= stem_length
        if wanted is not None:
            term_mask &= wanted[feature_idx] | wanted[feature_idx + 1]
        positions = np.flatnonzero(term_mask[words.codes])
        occurrences.append(
            text_idx[positions] << _TERM_BITS | feature_idx[words.codes[positions]]
        )
    keys, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    keys = np.append(
        keys,
        keys[
            (counts > 1)
            & (counts * _HIGH_FREQUENCY_THRESHOLD >= lengths[keys >> _TERM_BITS])
        ]
        + 1,
    )

    repeats = _repeat_counts(text_idx, indices_by_length[0][words.codes], len(texts))
    ratios = (
        np.column_stack([_shape_counts(words, normalized, text_idx), *repeats])
        / (lengths + _SMOOTHING_WORDS)[:, None]
    )
    ratio_text_idx, metric_idx, level_idx = np.nonzero(
        ratios[:, :, None] >= _RATIO_THRESHOLDS
    )
    return (
        np.concatenate([keys >> _TERM_BITS, ratio_text_idx]),
        np.concatenate(
            [
                keys & (2**_TERM_BITS - 1),
                2**_TERM_BITS + metric_idx * len(_RATIO_THRESHOLDS) + level_idx,
            ]
        ),
    )


def _hash_feature_indices(normalized: pa.Array, stem_length: int) -> np.ndarray:
    """Hash each word's first ``stem_length`` characters (the whole word if 0) to an even feature index."""
    terms = (
        pc.utf8_slice_codeunits(normalized, 0, stem_length)
        if stem_length
        else normalized
    ).dictionary_encode()
    hashes = (hash_words(terms.dictionary).view(np.int64) + stem_length) % 2 ** (
        _TERM_BITS - 1
    )
    return 2 * hashes[terms.indices.to_numpy()]


def _shape_counts(
    words: Words, normalized: pa.Array, text_idx: np.ndarray
) -> np.ndarray:
    """Count words per text and unusual shape: punctuation count (capped at 3), all caps, or no alphanumerics."""
    normalized_lengths = pc.utf8_length(normalized).to_numpy()
    punctuation_counts = (
        pc.utf8_length(words.vocabulary).to_numpy() - normalized_lengths
    ).clip(0, 3)
    is_uppercase = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        normalized_lengths > 1
    )
    shapes = punctuation_counts + 4 * is_uppercase + 8 * (normalized_lengths == 0)
    num_bins = (len(words.bounds) - 1) * _NUM_WORD_SHAPES
    return np.bincount(
        text_idx * _NUM_WORD_SHAPES + shapes[words.codes], minlength=num_bins
    ).reshape(-1, _NUM_WORD_SHAPES)[:, 1:]


def _repeat_counts(
    text_idx: np.ndarray, word_hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count consecutive duplicate words and repeated bigrams in each text, excluding first occurrences."""
    same_text = text_idx[1:] == text_idx[:-1]
    word_repeats = text_idx[1:][same_text & (word_hashes[1:] == word_hashes[:-1])]
    bigrams = np.sort(
        (
            text_idx[1:] << 32
            | (word_hashes[:-1] * 0x9E3779B1 + word_hashes[1:]) & 0xFFFFFFFF
        )[same_text]
    )
    bigram_repeats = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32
    return np.bincount(word_repeats, minlength=num_texts), np.bincount(
        bigram_repeats, minlength=num_texts
    )

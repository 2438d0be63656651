"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from helioframe.llm.words import iter_text_batches, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_REMEMBERED_BYTES = 64 << 20

_IDS = pa.list_(pa.uint32())
_ENCODE_BYTES = 64 << 10
_SPACING_PROBE = " It's  3.5 o'clock,\n\n\tsaid Zoë. "


def default_vocabulary() -> str:
    """Return the path of ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """Encodes texts without adding special tokens.

    If the tokenizer drops whitespace, a text's token ids are the concatenated ids of its words. Each word is then
    encoded once and cached, up to ``MAX_REMEMBERED_BYTES``, which is several times faster than encoding the full text.
    """

    def __init__(self, vocabulary_path: str) -> None:
        self.tokenizer = Tokenizer.from_str(
            Path(vocabulary_path).read_text(encoding="utf-8")
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probes = [_SPACING_PROBE, *_SPACING_PROBE.split()]
        full_text_ids, *ids_per_word = (
            self.tokenizer.encode(probe, add_special_tokens=False).ids
            for probe in probes
        )
        self.drops_spaces = full_text_ids == [
            token for ids in ids_per_word for token in ids
        ]
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets of each text in it."""
        if not self.drops_spaces:
            ids_per_text = self._encode_each(texts)
            return ids_per_text.values.to_numpy(), ids_per_text.offsets.to_numpy()
        words = split_words(texts)
        ids_per_word = self._look_up(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        vocab_idx = (
            pc.index_in(self.known_words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self.known_words) + np.arange(len(cache_misses))

        new_words = vocabulary.take(cache_misses)
        all_words = pa.concat_arrays([self.known_words, new_words])
        all_ids = pa.concat_arrays([self.known_ids, self._encode_each(new_words)])
        token_ids = all_ids.take(cache_idx)
        fits_in_cache = all_words.nbytes + all_ids.nbytes <= MAX_REMEMBERED_BYTES
        self.known_words, self.known_ids = (
            (all_words, all_ids) if fits_in_cache else (vocabulary, token_ids)
        )
        return token_ids

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_batches = []
        for batch in iter_text_batches(strings, _ENCODE_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _IDS)
            )
        return pa.concat_arrays(encoded_batches)

"""Detect benchmark items leaked into training documents, using BM25 retrieval and n-gram overlap verification.

The items are indexed and each document passage is a query, so the search does not shuffle documents.
Matching ignores case and punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.frames import (
    limit_arrow_batch_size,
    share,
    text_key,
    text_or_empty,
    unique_column_name,
)
from helioframe.llm.item_index import ItemIndex
from helioframe.llm.words import (
    Words,
    normalize_words,
    sizes_to_offsets,
    iter_text_batches,
    hash_ngrams,
    hash_words,
    split_words,
)
from helioframe.operators.joins import join_lookup
from helioframe.operators.reuse import materialize, scratch_tables

MAX_INDEX_WORDS = 500_000

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_ANSWER_SHARE = 0.25
_MIN_MARGIN = 32
_LEAK_FIELDS = ("first_word", "score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    An item is retrieved if the passage's BM25 score, normalized by the score of the item's own text, is at least
    ``min_score``. Overlap is the fraction of question or answer words covered by n-grams of length ``run_words``
    that also occur in the passage. A leak is confirmed if both overlaps reach ``min_overlap``, or if the question
    has at least ``telling_words`` words and its overlap reaches ``min_question_overlap``.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    min_question_overlap: float = 0.7
    telling_words: int = 8


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    question_col: str = "text",
    answer_col: str | None = None,
    item_id_col: str = "item_id",
    text_col: str = "text",
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns, replacing any existing columns with those names.

    ``leaks`` has one entry per leaked item, sorted by ``item_id``, with the ``first_word``, ``score``,
    ``question_overlap`` and ``answer_overlap`` of the best-matching passage (ties go to the earliest). Without
    ``answer_col``, the last quarter of an item's words is used as its answer. An empty answer has an overlap of 1.
    Benchmarks larger than ``max_index_words`` are indexed in shards, which does not change the result. Each shard
    takes one pass over the documents and is released before the next, so memory does not grow with benchmark size.

    Null texts are treated as empty. Empty documents are never contaminated and empty questions match nothing.
    Passages overlap by at least the length of the longest item, and long texts are not truncated. Items are
    deduplicated; duplicate documents each get a result and keep their other columns. If ``items`` is empty, no
    document is contaminated. If ``docs`` is empty, so is the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as store:
        tokenized = store(_tokenize_items(items, item_id_col, question_col, answer_col))
        length = F.size("words")
        item_count, total_words, max_length = tokenized.agg(
            F.count("*"), F.sum(length), F.max(length)
        ).first()
        id_type = tokenized.schema["item_id"].dataType.simpleString()
        metric_fields = "first_word: long, score: double, question_overlap: double, answer_overlap: double"
        leak_type = f"array<struct<item_id: {id_type}, {metric_fields}>>"
        no_leaks = F.array().cast(leak_type)
        if not item_count:
            return _add_leak_columns(docs, no_leaks)

        weighted = store(
            _add_bm25_weights(tokenized, item_count, total_words / item_count)
        )
        num_shards = math.ceil(total_words / max_index_words)
        searchers = _broadcast_searchers(
            weighted, num_shards, max(max_length, _MIN_MARGIN), criteria
        )
        text = text_or_empty(text_col)
        if num_shards == 1:
            return _add_leak_columns(docs, _search(text, next(searchers), leak_type))

        key_col = unique_column_name(docs, "text_key")
        leaks_col = unique_column_name(docs, "found")
        shard_hits = []
        for searcher in searchers:
            leak = F.explode_outer(_search(text, searcher, leak_type)).alias(leaks_col)
            shard_hits.append(
                store(docs.select(text_key(text).alias(key_col), leak).dropna())
            )
            searcher.destroy()
        text_leaks = (
            reduce(DataFrame.union, shard_hits)
            .groupBy(key_col)
            .agg(F.collect_set(leaks_col).alias(leaks_col))
        )
        joined = join_lookup(
            docs.withColumn(key_col, text_key(text)),
            materialize(text_leaks),
            [key_col],
            "left",
        )
        return _add_leak_columns(joined, F.coalesce(leaks_col, no_leaks)).drop(
            key_col, leaks_col
        )


def _add_leak_columns(docs: DataFrame, leaks: Column) -> DataFrame:
    return docs.withColumn("leaks", F.sort_array(leaks)).withColumn(
        "contaminated", F.size("leaks") > 0
    )


def _tokenize_and_normalize(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words._replace(vocabulary=normalize_words(words.vocabulary)).without_empty()


def _tokenize_items(
    items: DataFrame, id_col: str, question_col: str, answer_col: str | None
) -> DataFrame:
    """Return each distinct ``item`` with its ``words``, of which the first ``question_words`` form the question."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = _tokenize_and_normalize(texts)
        return pa.ListArray.from_arrays(
            pa.array(words.bounds, pa.int32()), words.vocabulary.take(words.codes)
        )

    words = question = tokenize(text_or_empty(question_col))
    question_len = F.size(question)
    if answer_col:
        words = F.concat(question, tokenize(text_or_empty(answer_col)))
    else:
        question_len -= F.floor(question_len * _ANSWER_SHARE)
    tokenized = items.select(
        F.col(id_col).alias("item_id"),
        words.alias("words"),
        question_len.alias("question_words"),
    )
    return (
        tokenized.where(F.col("question_words") > 0)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )


def _add_bm25_weights(
    items: DataFrame, item_count: int, mean_length: float
) -> DataFrame:
    """Add each item's distinct ``terms`` and their BM25 ``weights``, computed over the whole benchmark."""
    occurrences = items.select(
        "item", F.size("words").alias("length"), F.explode("words").alias("term")
    )
    term_freqs = occurrences.groupBy("item", "length", "term").count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((item_count - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / mean_length)
    weight = idf * F.col("count") * (_K1 + 1) / (F.col("count") + length_norm)
    entries = F.sort_array(F.collect_list(F.struct("term", weight.alias("weight"))))
    per_item = (
        term_freqs.join(doc_freqs, "term").groupBy("item").agg(entries.alias("entries"))
    )
    weighted = per_item.select(
        "item",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )
    return items.join(weighted, "item")


class _LeakSearcher:
    """Searches texts for one benchmark shard, using passages of ``3 * margin`` words with a ``2 * margin`` stride."""

    def __init__(self, items: pa.Table, margin: int, criteria: LeakCriteria) -> None:
        self.margin, self.criteria = margin, criteria
        self.item_ids = items["item_id"].combine_chunks()
        self.question_words = items["question_words"].to_numpy()
        self.vocabulary = pc.unique(pc.list_flatten(items["terms"]))
        # All out-of-vocabulary words share the id after the last term.
        self.term_hashes = np.append(hash_words(self.vocabulary), np.uint64(0))
        self.words = self._numbered(items["words"])
        weights = [
            item_weights / item_weights.sum()
            for item_weights in items["weights"].to_numpy()
        ]
        self.index = ItemIndex(
            self._numbered(items["terms"]),
            weights,
            len(self.vocabulary),
            criteria.min_score,
        )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words = _tokenize_and_normalize(texts)
        terms = self._term_numbers(words.vocabulary)[words.codes]
        stride = 2 * self.margin
        passage_offsets = sizes_to_offsets(np.diff(words.bounds) // stride + 1)

        indexed = np.flatnonzero(self.index.is_listed[terms])
        doc_indices = words.owners()[indexed]
        local_passages, positions = np.divmod(
            indexed - words.bounds[doc_indices], stride
        )
        passages = passage_offsets[doc_indices] + local_passages
        in_overlap = (local_passages > 0) & (positions < self.margin)
        candidates = self.index.candidates(
            np.concatenate([passages, passages[in_overlap] - 1]),
            terms[np.concatenate([indexed, indexed[in_overlap]])],
        )

        best_matches: dict[tuple[int, int], tuple] = {}
        for passage, item in sorted(candidates):
            doc_idx = int(passage_offsets.searchsorted(passage, "right")) - 1
            first_word = (passage - passage_offsets[doc_idx]) * stride
            doc_terms = terms[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            metrics = self._confirm(
                item, doc_terms[first_word : first_word + stride + self.margin]
            )
            if metrics and (
                (doc_idx, item) not in best_matches
                or metrics > best_matches[doc_idx, item][1:]
            ):
                best_matches[doc_idx, item] = (first_word, *metrics)
        return self._as_lists(best_matches, len(texts))

    def _confirm(
        self, item: int, passage: np.ndarray
    ) -> tuple[float, float, float] | None:
        criteria = self.criteria
        score = self.index.score(item, passage)
        if score < criteria.min_score:
            return None
        question, answer = np.split(self.words[item], [self.question_words[item]])
        q_overlap = self._overlap(question, passage)
        a_overlap = self._overlap(answer, passage)
        q_matches = (
            len(question) >= criteria.telling_words
            and q_overlap >= criteria.min_question_overlap
        )
        return (
            (score, q_overlap, a_overlap)
            if q_matches or min(q_overlap, a_overlap) >= criteria.min_overlap
            else None
        )

    def _overlap(self, terms: np.ndarray, passage: np.ndarray) -> float:
        if not len(terms):
            return 1.0
        n = min(self.criteria.run_words, len(terms))
        is_match = np.isin(
            hash_ngrams(self.term_hashes[terms], n),
            hash_ngrams(self.term_hashes[passage], n),
        )
        return np.count_nonzero(np.convolve(is_match, np.ones(n))) / len(terms)

    def _as_lists(
        self, leaks: dict[tuple[int, int], tuple], text_count: int
    ) -> pa.ListArray:
        doc_indices, items = np.array(list(leaks), np.int64).reshape(-1, 2).T
        first_words, *metrics = (
            np.array(list(leaks.values()), float).reshape(-1, len(_LEAK_FIELDS)).T
        )
        fields = [
            self.item_ids.take(items),
            pa.array(first_words.astype(np.int64)),
            *map(pa.array, metrics),
        ]
        offsets = pa.array(
            sizes_to_offsets(np.bincount(doc_indices, minlength=text_count)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["item_id", *_LEAK_FIELDS])
        )

    def _term_numbers(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, value_set=self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    def _numbered(self, word_lists: pa.ChunkedArray) -> list[np.ndarray]:
        end_offsets = np.cumsum(pc.list_value_length(word_lists).to_numpy())
        return np.split(
            self._term_numbers(pc.list_flatten(word_lists)), end_offsets[:-1]
        )


def _broadcast_searchers(
    items: DataFrame, num_shards: int, margin: int, criteria: LeakCriteria
) -> Iterator[Broadcast]:
    """Lazily build and broadcast a ``_LeakSearcher`` for each non-empty shard of the items."""
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        ).toArrow()
        if len(shard_items):
            yield share(
                items.sparkSession, _LeakSearcher(shard_items, margin, criteria)
            )


def _search(text: Column, searcher: Broadcast, leak_type: str) -> Column:
    @F.arrow_udf(leak_type)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [searcher.value.leaks(batch) for batch in iter_text_batches(texts)]
        )

    return search(text)

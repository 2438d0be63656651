"""Exact substring deduplication of a corpus (Lee et al., 2022) using a distributed sparse suffix array.

1. Select anchors in each text (see ``anchors``) and shuffle only their hashes.
2. For each anchor that occurs more than once, extract its segment and shuffle it to the anchor's bucket.
3. Within each bucket, sort the suffixes that start at the anchors and the reversed text preceding them (see
   ``suffix_sort``). Two windows are equal if and only if they match far enough in both directions.
4. Join the repeated spans back to their texts and remove them.

Hashes are used only to generate candidates. Window equality is always verified against the bytes.

Word-level passages use the same steps, on texts in which each word is encoded as its 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.anchors import SegmentFinder, count_anchor_positions
from helioframe.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_texts,
    text_key,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from helioframe.llm.suffix_sort import sort_suffixes
from helioframe.llm.words import (
    iter_text_batches,
    hash_words,
    positions_in_runs,
    split_words,
)
from helioframe.operators.reuse import Materializer, materialize, scratch_tables

MIN_BYTES = 400
MAX_BUCKET_SIZE = 1_024

_NUM_SUB_BUCKETS = 8
_WORD_BYTES = 8
_BATCH_BYTES = 1 << 20
_ANCHORS_SCHEMA = (
    "text_key binary, start long, size long, lead long, anchor long, echo long"
)
_SEGMENTS_SCHEMA = (
    "text_key binary, start long, lead long, anchor long, copied boolean, bytes binary"
)
_SPANS_SCHEMA = "text_key binary, start long, end long"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Encodes texts as a flat byte buffer to search, plus the offsets of each text in it.
_ByteEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    max_bucket: int = MAX_BUCKET_SIZE,
    text_col: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, adding or replacing the ``removed_spans`` and ``kept_bytes`` columns.

    A byte of a UTF-8 text is removed if it falls in a window of ``min_bytes`` bytes that also occurs at another
    position in any text. All occurrences are removed, including the first. ``removed_spans`` lists the maximal
    removed spans as ``start`` and ``end`` (exclusive), and ``kept_bytes`` concatenates the remaining bytes. With
    ``whole_characters``, spans are extended to character boundaries so that the output is valid UTF-8.
    ``max_bucket`` limits the number of suffixes sorted together and does not affect the result.

    A long passage of short words is retained if it is smaller than the window. With ``passage_words``, a second
    search adds ``repeated_passages``: the maximal spans covered by repeated n-grams of that many words, as word
    indices ``start`` and ``end`` (exclusive). Words are split on ASCII whitespace and are case-sensitive. These
    spans are computed on the input text and do not affect what is removed.

    Null text is treated as empty, and text shorter than the window is unchanged. Long texts are not truncated.
    Duplicate rows count as repeats of each other, so their entire text is removed. Ids are ignored, other columns
    pass through, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("A window needs at least one byte.")
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage needs at least one word.")
    limit_arrow_batch_size(docs.sparkSession)
    key_col, spans_col, passages_col = (
        unique_column_name(docs, name) for name in ("text_key", "spans", "passages")
    )
    with scratch_tables(docs.sparkSession) as store:
        spans = _find_repeated_spans(
            docs, text_col, _flatten_bytes, min_bytes, max_bucket, store
        )
        spans_per_text = materialize(_collect_spans_per_text(spans)).toDF(
            key_col, spans_col
        )
    if passage_words is not None:
        passages = _find_repeated_passages(docs, text_col, passage_words, max_bucket)
        spans_per_text = spans_per_text.join(
            passages.toDF(key_col, passages_col), key_col, "full"
        )

    text = text_or_empty(text_col)
    joined = docs.join(spans_per_text, text_key(text) == F.col(key_col), "left")
    result = with_struct_fields(
        joined, _remove_spans(text.cast("binary"), F.col(spans_col), whole_characters)
    )
    if passage_words is not None:
        result = result.withColumn(
            "repeated_passages", F.coalesce(passages_col, F.array())
        )
    return result.drop(key_col, spans_col, passages_col)


def _find_repeated_passages(
    docs: DataFrame, text_col: str, min_words: int, max_bucket: int
) -> DataFrame:
    """Return one row per ``text_key`` that has repeated passages, listing their maximal word spans."""

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _merge_spans(b"", row.values, whole_characters=False)
                for row in span_lists
            ],
            _SPAN_LIST_TYPE,
        )

    # Hashes of different words can share a prefix or suffix, so count only words fully contained in a match.
    word_bounds = {
        "start": F.ceil(F.col("start") / _WORD_BYTES),
        "end": F.floor(F.col("end") / _WORD_BYTES),
    }
    with scratch_tables(docs.sparkSession) as store:
        spans = _find_repeated_spans(
            docs,
            text_col,
            _encode_word_hashes,
            min_words * _WORD_BYTES,
            max_bucket,
            store,
        )
        word_spans = spans.withColumns(word_bounds).where(F.col("start") < F.col("end"))
        return materialize(
            _collect_spans_per_text(word_spans).withColumn(
                "spans", merge_spans_udf("spans")
            )
        )


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _find_repeated_spans(
    docs: DataFrame,
    text_col: str,
    spell: _ByteEncoder,
    window: int,
    max_bucket: int,
    store: Materializer,
) -> DataFrame:
    """Return the spans covered by repeated windows for each ``text_key``. Spans may overlap."""
    text = text_or_empty(text_col)
    keyed = docs.select(
        text_key(text).alias("text_key"), text.cast("binary").alias("bytes")
    )
    anchors = store(
        keyed.mapInArrow(
            partial(_find_anchors, spell=spell, window=window), _ANCHORS_SCHEMA
        )
    )
    repeated_anchors = store(
        anchors.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    candidates = (
        anchors.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "size", "lead", "anchor")).alias("wanted"))
    )
    sources = deduplicate_texts(docs, text_col).join(candidates, "text_key")
    sources = sources.withColumns(
        {"text": F.col("text").cast("binary"), "wanted": F.sort_array("wanted")}
    )
    segments = store(
        sources.mapInArrow(
            partial(_extract_segments, spell=spell, window=window), _SEGMENTS_SCHEMA
        )
    )

    buckets, duplicate_dfs = _limit_bucket_sizes(
        segments.drop("copied"), window, max_bucket, store
    )
    partitioned = buckets.repartition("anchor").sortWithinPartitions("anchor")
    span_dfs = [
        partitioned.mapInArrow(partial(_search_buckets, window=window), _SPANS_SCHEMA),
        _to_spans(anchors.where(F.col("echo") > 0), F.col("echo")),
        *(
            _to_spans(df, F.length("bytes"))
            for df in (segments.where("copied"), *duplicate_dfs)
        ),
    ]
    return reduce(DataFrame.unionByName, span_dfs)


def _to_spans(df: DataFrame, size: Column) -> DataFrame:
    return df.select("text_key", "start", (F.col("start") + size).alias("end"))


def _limit_bucket_sizes(
    segments: DataFrame, window: int, max_bucket: int, store: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Return segments in buckets of at most ``max_bucket`` rows, and the exact duplicates found in larger buckets.

    Exact duplicates in a skewed bucket are repeated in full, so only one representative needs to be searched. If too
    many distinct segments remain, they are split into sub-buckets with longer, more selective anchors. A segment
    with a single window is its own anchor, which guarantees that splitting terminates.
    """
    bucket_dfs, duplicate_dfs = [], []
    num_positions = count_anchor_positions(window)
    while True:
        skewed_anchors = store(_find_skewed_anchors(segments, max_bucket))
        if skewed_anchors.isEmpty():
            bucket_dfs.append(segments)
            break
        bucket_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
        dedup_cols = ["anchor", "lead", "bytes"]
        origin = F.min(F.struct("text_key", "start")).alias("origin")
        segment_counts = store(
            skewed_segments.groupBy(*dedup_cols).agg(
                origin, F.count("*").alias("count")
            )
        )
        duplicate_dfs.append(
            skewed_segments.join(
                segment_counts.where(F.col("count") > 1), dedup_cols, "left_semi"
            )
        )
        if num_positions == 1:
            break
        num_positions = math.ceil(num_positions / _NUM_SUB_BUCKETS)
        distinct = segment_counts.select("origin.*", *dedup_cols)
        still_skewed = _find_skewed_anchors(distinct, max_bucket)
        bucket_dfs.append(distinct.join(still_skewed, "anchor", "left_anti"))
        segments = store(
            _split_into_sub_buckets(
                distinct.join(still_skewed, "anchor", "left_semi"),
                window,
                num_positions,
            )
        )
    return reduce(DataFrame.unionByName, bucket_dfs), duplicate_dfs


def _find_skewed_anchors(segments: DataFrame, max_bucket: int) -> DataFrame:
    return segments.groupBy("anchor").count().where(F.col("count") > max_bucket)


def _split_into_sub_buckets(
    segments: DataFrame, window: int, num_positions: int
) -> DataFrame:
    """Group each segment's windows by distance to the anchor, with ``num_positions`` distances per sub-bucket.

    The new anchor is the range where all windows of a full group overlap. Equal windows are the same distance from
    their old anchor, so they get the same new anchor.
    """
    lead = F.col("lead")
    min_dist = F.col("lead") - (F.length("bytes") - window)
    exploded = segments.withColumn(
        "strip",
        F.explode(
            F.sequence(F.floor(min_dist / num_positions), F.floor(lead / num_positions))
        ),
    )
    shift = F.col("strip") * num_positions
    upper_dist = F.least(lead, shift + num_positions - 1)
    lower_dist = F.greatest(min_dist, shift)

    def slice_bytes(start: Column, size: Column) -> Column:
        return F.substring("bytes", (start + 1).cast("int"), size.cast("int"))

    return exploded.select(
        "text_key",
        (F.col("start") + lead - upper_dist).alias("start"),
        (upper_dist - shift).alias("lead"),
        F.xxhash64(
            "anchor",
            "strip",
            slice_bytes(lead - shift, F.lit(window - num_positions + 1)),
        ).alias("anchor"),
        slice_bytes(lead - upper_dist, upper_dist - lower_dist + window).alias("bytes"),
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], spell: _ByteEncoder, window: int
) -> Iterator[pa.RecordBatch]:
    finder = SegmentFinder(window)
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(batch["bytes"]):
            anchor_batches = [
                pa.record_batch(columns) for columns in finder.segments(*spell(texts))
            ]
            if anchor_batches:
                anchors = pa.concat_batches(anchor_batches)
                yield anchors.set_column(
                    0,
                    "text_key",
                    batch["text_key"].slice(row_offset).take(anchors["text"]),
                )
            row_offset += len(texts)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], spell: _ByteEncoder, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments in bounded batches, since they overlap and can total many times the text size."""
    batch_size = max(_BATCH_BYTES // window, 1)
    for batch in batches:
        data, offsets = spell(batch["text"])
        all_candidates = batch["wanted"].flatten()
        all_text_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        )
        for i in range(0, len(all_candidates), batch_size):
            candidates, text_idx = (
                all_candidates.slice(i, batch_size),
                all_text_idx[i : i + batch_size],
            )
            starts = offsets[text_idx] + candidates.field("start").to_numpy()
            ranges = zip(
                starts.tolist(),
                (starts + candidates.field("size").to_numpy()).tolist(),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(text_idx),
                    **{
                        name: candidates.field(name)
                        for name in ("start", "lead", "anchor")
                    },
                    "copied": batch["copies"].to_numpy()[text_idx] > 1,
                    "bytes": pa.array(
                        [data[start:end].tobytes() for start, end in ranges],
                        pa.binary(),
                    ),
                }
            )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in batches sorted by anchor, processing a bounded number of complete buckets at a time."""
    batch_size = max(_BATCH_BYTES // window, 1)
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            segments = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            anchors = segments["anchor"].to_numpy()
            last_bucket_start = int(np.searchsorted(anchors, anchors[-1]))
            if last_bucket_start:
                yield _find_segment_repeats(
                    segments.slice(0, last_bucket_start), window
                )
            pending = [segments.slice(last_bucket_start)]
    for segments in pending:
        yield _find_segment_repeats(segments, window)


def _find_segment_repeats(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the span from each segment's first repeated window to its last; all its windows overlap at the anchor."""
    data, offsets = _flatten_bytes(segments["bytes"])
    leads = segments["lead"].to_numpy()
    bucket_sizes = np.unique(segments["anchor"].to_numpy(), return_counts=True)[1]
    window_counts = np.diff(offsets) - window + 1
    segment_idx = np.repeat(np.arange(len(leads)), window_counts)
    shifts = positions_in_runs(window_counts)
    distances = leads[segment_idx] - shifts

    # Rows extend into adjacent segments. This affects their sort order only beyond the bytes that a window uses.
    views = sliding_window_view(np.pad(data, window), window)
    anchor_pos = offsets[:-1] + leads
    lookback = np.arange(leads.max() + 1)
    right_classes = _prefix_classes(
        views[anchor_pos + window], bucket_sizes, window - lookback
    )[segment_idx, distances]
    left_classes = _prefix_classes(
        views[anchor_pos, ::-1][:, : len(lookback)], bucket_sizes, lookback
    )[segment_idx, distances]

    window_keys = (
        right_classes.astype(np.int64) * (len(leads) + 1) + left_classes
    ) * len(lookback) + distances
    order = np.argsort(window_keys)
    match_idx = np.flatnonzero(np.diff(window_keys[order]) == 0)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[match_idx]] = is_repeated[order[match_idx + 1]] = True

    segment_idx = segment_idx[is_repeated]
    shifts = shifts[is_repeated]
    first = np.flatnonzero(np.diff(segment_idx, prepend=-1))
    last = np.flatnonzero(np.diff(segment_idx, append=-1))
    starts = segments["start"].to_numpy()[segment_idx[first]]
    keys = segments["text_key"].take(segment_idx[first])
    return pa.record_batch(
        {
            "text_key": keys,
            "start": starts + shifts[first],
            "end": starts + shifts[last] + window,
        }
    )


def _prefix_classes(
    suffixes: np.ndarray, bucket_sizes: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return class ids where ``[i, k]`` is equal for a bucket's suffixes sharing a ``prefix_lengths[k]``-byte prefix."""
    order, lcp = sort_suffixes(suffixes, bucket_sizes)
    classes = np.empty((len(order), len(prefix_lengths)), np.int32)
    classes[order] = np.cumsum(lcp[:, None] < prefix_lengths, axis=0, dtype=np.int32)
    return classes


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all values, and the offsets of each value."""
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _encode_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts like ``_flatten_bytes``, encoding each word as its hash so that all words have a fixed width."""
    words = split_words(texts.cast(pa.large_binary()).view(pa.large_string()))
    return (
        hash_words(words.vocabulary)[words.codes].view(np.uint8),
        words.bounds * _WORD_BYTES,
    )


def _remove_spans(text_bytes: Column, spans: Column, whole_characters: bool) -> Column:
    """Merge a text's sorted spans and concatenate the bytes outside them."""

    @F.arrow_udf(
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        removed_spans, kept_bytes = [], []
        for text, text_spans in zip(texts, span_lists, strict=True):
            content = text.as_py()
            merged = (
                _merge_spans(content, text_spans.values, whole_characters)
                if text_spans.is_valid
                else []
            )
            bounds = [0, *(offset for span in merged for offset in span), len(content)]
            removed_spans.append(merged)
            kept_bytes.append(
                b"".join(
                    content[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        fields = [
            pa.array(removed_spans, _SPAN_LIST_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["removed_spans", "kept_bytes"])

    return remove_spans_udf(text_bytes, spans)


def _merge_spans(
    text: bytes, spans: pa.StructArray, whole_characters: bool
) -> list[tuple[int, int]]:
    def is_inside_character(offset: int) -> bool:
        return whole_characters and 0 < offset < len(text) and text[offset] >> 6 == 0b10

    merged: list[tuple[int, int]] = []
    for start, end in zip(
        spans.field("start").to_pylist(), spans.field("end").to_pylist(), strict=True
    ):
        while is_inside_character(start):
            start -= 1
        while is_inside_character(end):
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged

"""Pack documents into training sequences with few splits and little padding.

``chunk_documents`` tokenizes and chunks the documents, ``assign_chunks_to_sequences`` maps each chunk to a sequence,
and ``assemble_sequences`` concatenates the chunks into training rows. Token ids are serialized as little-endian
unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.llm.frames import (
    limit_arrow_batch_size,
    add_group_row_numbers,
    share,
    text_or_empty,
    unique_column_name,
)
from helioframe.llm.packing_plan import PackingStrategy, plan_sequences
from helioframe.llm.tokens import TextEncoder, default_vocabulary
from helioframe.llm.words import sizes_to_offsets, iter_text_batches, positions_in_runs
from helioframe.operators.reuse import materialize
from helioframe.sources.tables import create_small_dataframe

WINDOW = 2048
END_OF_DOCUMENT = 1

_ID_TYPE = np.dtype("<u4")
_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens", "token_ids")


def chunk_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``.

    ``eos_id`` is appended to every document, so a null or empty text produces a single one-token chunk. Only documents
    longer than the window are split, into full windows plus a remainder. Every row is treated as a document, including
    duplicates and rows with null ids. Other columns are ignored, and empty input produces no chunks.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = share(
        docs.sparkSession, TextEncoder(vocabulary_path or default_vocabulary())
    )

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                token_ids, offsets = encoder.value.encode(texts)
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype(
                    _ID_TYPE, copy=False
                )
                yield _build_chunk_batch(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    window,
                )
                row_offset += len(texts)

    texts_df = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        encode_and_chunk,
        f"doc_id {id_type}, start long, length long, doc_tokens long, token_ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = WINDOW, depth: int = 3
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on chunks with ``doc_id``, ``start`` and ``length`` columns.

    Only the length histogram is collected to the driver, where ``plan_sequences`` allocates slots. Chunks of equal
    length fill their slots in hash order of ``doc_id`` and ``start``, so the result is deterministic; duplicate
    rows get adjacent slots. Sequence ids start at 0, and chunks within a sequence are contiguous.
    """
    spark = chunks.sparkSession
    chunk_id_col = unique_column_name(chunks, "piece")
    materialized_df = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            chunk_id_col, F.monotonically_increasing_id()
        )
    )
    histogram = dict(materialized_df.groupBy("length").count().collect())
    slot_ranges_df = create_small_dataframe(
        spark,
        _iter_slot_ranges(plan_sequences(histogram, window, depth)),
        "length long, first_rank long, end_rank long, first_sequence long, per_sequence long",
    )

    ranked_df = add_group_row_numbers(
        materialized_df.select(chunk_id_col, "doc_id", "start", "length"),
        "length",
        ["doc_id", "start"],
        "rank",
    )
    assigned_df = (
        ranked_df.join(F.broadcast(slot_ranges_df), "length")
        .where(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    )
    positions_df = assigned_df.select(
        chunk_id_col,
        "sequence_id",
        (cumulative_length - F.col("length")).alias("offset"),
    )
    return materialized_df.join(positions_df, chunk_id_col).drop(chunk_id_col)


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = WINDOW, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``token_ids`` padded to the window, plus its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = np.array([padding_id], _ID_TYPE).tobytes()
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * _ID_TYPE.itemsize, F.lit(padding)).alias(
                "token_ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, flat_token_ids: np.ndarray, token_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // window)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    doc_lengths = token_counts[doc_indices].astype(np.int64)
    starts = positions_in_runs(chunk_counts) * window
    lengths = np.minimum(doc_lengths - starts, window)
    byte_offsets = (sizes_to_offsets(lengths) * _ID_TYPE.itemsize).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_token_ids)],
    )
    return pa.record_batch(
        [doc_ids.take(doc_indices), starts, lengths, doc_lengths, token_ids],
        names=_CHUNK_FIELDS,
    )


def _iter_slot_ranges(
    strategies: list[PackingStrategy],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the rank range and target sequences for each chunk length in each packing strategy."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for strategy in strategies:
        for length, count in strategy.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + count * strategy.repeats, first_sequence, count
            next_rank[length] += count * strategy.repeats
        first_sequence += strategy.repeats

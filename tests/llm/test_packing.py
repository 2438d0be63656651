import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from helioframe.llm import tokens
from helioframe.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from helioframe.llm.packing_plan import (
    enumerate_exact_packings,
    plan_sequences,
    solve_repeat_counts,
)
from tests.llm.support import documents, generate_prose, with_clashing_columns

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's ΟΔΟΣ İ e\u0301 \u0301x\u00a0y\x1cz 😀 12.5%",
    "a<|endoftext|>b <|endoftext|>",
    "z" * 5_000,
]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_with_cache_eviction(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 30_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    encoder = tokens.TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    assert encoder.drops_spaces == by_word
    for _ in range(5):
        texts = [*EDGE_CASE_TEXTS, generate_prose(rng, 300)]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    packings = np.array(list(enumerate_exact_packings(24, 3)))
    matrix = np.array([np.bincount(row[row > 0], minlength=25) for row in packings]).T
    demand = np.append(0.0, np.random.default_rng(1).integers(0, 500, 24))
    repeats = np.zeros(len(packings))
    for packing_index, count in solve_repeat_counts(packings, demand).items():
        repeats[packing_index] = count
    negative_gradient = matrix.T @ (demand - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 1e-3
        and np.abs(negative_gradient[repeats > 0]).max() < 1e-3
    )


@pytest.mark.parametrize(
    ("window", "typical", "pieces"),
    [
        (2048, 600, 1_000),
        (2048, 600, 2_000_000),
        (2048, 3, 200_000),
        (1001, 200, 5_000),
    ],
)
def test_plan_assigns_each_chunk_once_with_low_padding(window, typical, pieces):
    lengths = (
        np.random.default_rng(2).lognormal(np.log(typical), 0.9, pieces).astype(int)
        % window
        + 1
    )
    histogram = Counter(lengths.tolist())
    patterns = plan_sequences(histogram, window)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            sum(length * count for length, count in pattern.contents)
            == window - pattern.free
            <= window
        )
        for length, count in pattern.contents:
            assigned_counts[length] += count * pattern.repeats
    assert assigned_counts == histogram
    assert (
        sum(pattern.free * pattern.repeats for pattern in patterns)
        < 0.015 * lengths.sum()
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary())
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(60)),
        "twice",
        "twice",
    ]
    ids = [None, *range(1, len(texts) - 2), 99, 99]
    chunks_df = chunk_documents(
        with_clashing_columns(documents(spark, texts, ids), "start", "length"),
        window=64,
    )
    assigned_df = assign_chunks_to_sequences(
        with_clashing_columns(chunks_df, "piece", "offset", "rank"), window=64
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, 64, padding_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    for chunk in assigned_df.collect():
        sequence_tokens = np.frombuffer(sequences[chunk.sequence_id].token_ids, "<u4")
        actual[
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            tuple(sequence_tokens[chunk.offset :][: chunk.length]),
        ] += 1
    expected = Counter()
    for doc_id, text in zip(ids, texts, strict=True):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(token_ids), tuple(token_ids[start : start + 64]))
            for start in range(0, len(token_ids), 64)
        )
    assert actual == expected
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.token_ids, "<u4")[num_tokens:].tolist() == [7] * (
            64 - num_tokens
        )


def test_empty_input_returns_no_chunks(spark):
    assert (
        assign_chunks_to_sequences(chunk_documents(documents(spark, []))).collect()
        == []
    )

import random
import re
from collections import Counter

import numpy as np
import pytest

from helioframe.llm.anchors import SegmentFinder
from helioframe.llm.repeated_spans import remove_repeated_spans
from helioframe.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    documents,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def brute_force(texts, window):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(data, repeat_mask, strict=True)
            if not is_repeated
        )
        yield tuple(
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ), kept_bytes


def assert_matches_brute_force(docs, texts, window, **kwargs):
    rows = remove_repeated_spans(docs, window, **kwargs).collect()
    actual = Counter(
        (row.text, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert actual == Counter(
        (text, *result)
        for text, result in zip(texts, brute_force(texts, window), strict=True)
    )
    return rows


def assert_passages_match_brute_force(rows, ngram_size):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    ngram_counts = Counter(ngram for row in rows for ngram in get_ngrams(row.text))
    for row in rows:
        repeat_mask = bytearray(len(split_words(row.text)))
        for start, ngram in enumerate(get_ngrams(row.text)):
            if ngram_counts[ngram] > 1:
                repeat_mask[start : start + ngram_size] = b"\1" * ngram_size
        assert list(map(tuple, row.repeated_passages)) == [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ]


@pytest.mark.parametrize("first_base", [0, 12_345])
def test_sorts_suffixes_despite_initial_hash_collisions(first_base):
    suffixes = np.random.default_rng(1).integers(0, 2, (120, 12), np.uint8)
    order, lcp_lengths = sort_suffixes(suffixes, np.array([1, 2, 37, 80]), first_base)
    for start, end in ((0, 1), (1, 3), (3, 40), (40, 120)):
        assert order[start:end].tolist() == sorted(
            range(start, end), key=lambda row: suffixes[row].tobytes()
        )
        common_prefix_mask = np.cumprod(
            suffixes[order[start + 1 : end]] == suffixes[order[start : end - 1]], axis=1
        )
        assert lcp_lengths[start:end].tolist() == [-1, *common_prefix_mask.sum(axis=1)]


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"ha " * 20_000, np.uint8)
    assert (
        sum(
            len(batch["start"])
            for batch in SegmentFinder(400).segments(data, np.array([0, len(data)]))
        )
        <= 3
    )


def test_handles_edge_case_rows_with_standard_window(spark):
    rng = random.Random(2)
    passage = generate_prose(rng, 120)
    duplicate_text = generate_prose(rng, 90)
    full_window, partial_window = (
        rng.randbytes(200).hex()[:size] for size in (400, 399)
    )
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        duplicate_text,
        duplicate_text,
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{partial_window}>",
        f"[{partial_window}]",
    ]
    texts += [
        full_window[:200],
        full_window[200:],
        "a" * 400,
        "b" * 401,
        "ha " * 30_000,
        f"{passage} - {passage}",
    ]
    texts.append(generate_prose(rng, 25_000) + passage + generate_prose(rng, 50))
    docs = documents(spark, texts, [None, 1, 1, 1, 2, 2, *range(6, len(texts))])
    rows = assert_matches_brute_force(
        with_clashing_columns(docs, "text_key", "spans", "kept_bytes"), texts, 400
    )
    assert {(row.text_key, row.spans) for row in rows} == {("theirs", "theirs")}


@pytest.mark.parametrize(("window", "max_bucket"), [(14, 1_024), (30, 3)])
def test_handles_dense_repeats_and_oversized_buckets(spark, window, max_bucket):
    rng = random.Random(window)

    def generate_text(size):
        return "".join(rng.choices("ab", k=size))

    passages = [generate_text(window - 3), generate_text(window + 10), "ab" * window]
    texts = [
        generate_text(rng.randint(0, 40))
        + rng.choice(passages)
        + generate_text(rng.randint(0, 40))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        documents(spark, texts), texts, window, max_bucket=max_bucket
    )


def test_detects_word_level_repeats_in_edge_case_rows(spark):
    rng = random.Random(3)
    passage, short_text, duplicate_text, intra_doc_repeat = (
        generate_prose(rng, count) for count in (51, 50, 90, 60)
    )
    texts = [
        None,
        "",
        " \n",
        duplicate_text,
        duplicate_text,
        short_text,
        short_text,
        f"{intra_doc_repeat} - {intra_doc_repeat}",
        "ha " * 30_000,
        "a " * 51,
        "b " * 52,
    ]
    texts += [
        passage.replace(" ", "\r\n\t"),
        passage.upper(),
        passage[:150],
        passage[150:],
    ]
    texts.append(f"{generate_prose(rng, 25_000)} {passage} {generate_prose(rng, 50)}")
    docs = with_clashing_columns(
        documents(spark, texts, [None] * len(texts)), "passages", "repeated_passages"
    )
    rows = assert_matches_brute_force(docs, texts, 400, passage_words=51)
    assert_passages_match_brute_force(rows, 51)
    assert {row.passages for row in rows} == {"theirs"}


@pytest.mark.parametrize(("width", "max_bucket"), [(1, 1_024), (6, 3)])
def test_repeated_passage_ends_at_first_mismatched_word(spark, width, max_bucket):
    rng = random.Random(width)
    bodies = (" ".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(300))
    texts = [f"before{i} {body} after{i}" for i, body in enumerate(bodies)]
    rows = assert_matches_brute_force(
        documents(spark, texts), texts, 400, max_bucket=max_bucket, passage_words=width
    )
    assert_passages_match_brute_force(rows, width)


def test_removed_spans_can_expand_to_utf8_character_boundaries(spark):
    # In UTF-8, é and ũ share their last byte, and ä and ö share their first byte.
    rows = remove_repeated_spans(
        documents(spark, ["1é shared words ä2", "3ũ shared words ö4"]), 10, True
    ).collect()
    assert sorted(bytes(row.kept_bytes) for row in rows) == [b"12", b"34"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []

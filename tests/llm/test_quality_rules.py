import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helioframe.llm.quality_rules import (
    BAD,
    fit_label_model,
    apply_quality_rules,
    text_metrics,
)
from tests.llm.support import (
    documents,
    generate_prose,
    generate_words,
    uses_python_workers,
    with_clashing_columns,
    split_words,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "a\x0bb\x0cc\u00a0d 😀<>",
        "x\nx\n \n \nx\r\nx",
        "a " * 8,
        "a " * 9,
        "a " * 9,
    ]
    texts += [
        " ".join(rng.choices(["a", "b#", "c\n"], k=rng.randint(5, 150)))
        for _ in range(40)
    ]
    texts.append(
        generate_prose(rng, 60_000) + " one two three four five six seven eight" * 2
    )
    ids = [None, *range(1, 6), 6, 6, *range(8, len(texts))]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "n_words", "votes", "kept"
    )
    rows = apply_quality_rules(docs).collect()
    assert Counter(tuple(row[:6]) for row in rows) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in zip(ids, texts, strict=True)
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_rejects_junk_but_keeps_prose_with_one_bad_vote(spark):
    rng = random.Random(2)
    prose = [generate_prose(rng, rng.randint(20, 300)) for _ in range(80)]
    junk = [
        separator.join(generate_words(rng, 80))
        for separator in ("### ", " | ")
        for _ in range(5)
    ]
    prose_with_symbols = generate_prose(rng, 150) + " " + "*" * 20
    rows = {
        row.doc_id: row
        for row in apply_quality_rules(
            documents(spark, [prose_with_symbols, *prose, *junk])
        ).collect()
    }
    assert [rows[doc_id].kept for doc_id in range(91)] == [True] * 81 + [False] * 10
    assert rows[0].votes.symbols == BAD


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(3)
    accuracies = (0.95, 0.85, 0.7, 0.6)
    vote_pattern_counts = Counter()
    for _ in range(40_000):
        true_label = 1 if rng.random() < 0.7 else -1
        vote_pattern_counts[
            tuple(
                (rng.random() < 0.8)
                * (true_label if rng.random() < accuracy else -true_label)
                for accuracy in accuracies
            )
        ] += 1
    model = fit_label_model(vote_pattern_counts, 4)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_metrics_avoid_python_udfs_and_empty_input_returns_no_rows(spark):
    assert not uses_python_workers(
        documents(spark, ["a"]).select(text_metrics(F.col("text")))
    )
    assert apply_quality_rules(documents(spark, [])).collect() == []

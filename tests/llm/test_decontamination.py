import random

import numpy as np
import pytest

from helioframe.llm.decontamination import find_leaks
from helioframe.llm.item_index import ItemIndex
from helioframe.sources.tables import create_small_dataframe
from tests.llm.support import documents, generate_prose, with_clashing_columns


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.9])
def test_candidate_search_has_full_recall_and_prunes_low_scores(threshold):
    rng = np.random.default_rng(1)
    terms = [np.unique(rng.zipf(1.2, rng.integers(1, 30)) % 400) for _ in range(300)]
    weights = [rng.dirichlet(np.log(item_terms + 2)) for item_terms in terms]
    index = ItemIndex(terms, weights, 400, threshold)
    queries = [rng.zipf(1.2, rng.integers(0, 80)) % 400 for _ in range(60)]
    passage_ids = np.repeat(np.arange(60), [len(query) for query in queries])
    word_ids = np.concatenate(queries)
    is_indexed = index.is_listed[word_ids]
    candidates = set(index.candidates(passage_ids[is_indexed], word_ids[is_indexed]))
    scores = {
        (i, item): index.score(item, query)
        for i, query in enumerate(queries)
        for item in range(300)
    }
    expected = {pair for pair, score in scores.items() if score >= threshold}
    assert expected and expected <= candidates
    assert all(scores[pair] >= threshold / 2 - 1e-9 for pair in candidates)


@pytest.mark.parametrize("max_index_words", [500_000, 700])
def test_detects_leaks_at_any_position_without_false_positives(spark, max_index_words):
    rng = random.Random(2)
    benchmark = [generate_prose(rng, rng.randint(15, 60)) for _ in range(30)]
    edited_words = benchmark[3].split()
    edited_words[7] = "changed"
    expected = {
        f"{generate_prose(rng, offset)} {benchmark[offset % 30]} end": [offset % 30]
        for offset in range(0, 400, 7)
    }
    expected |= {
        benchmark[0].upper().replace(" ", " ,\n"): [0],
        f"{benchmark[2]} {generate_prose(rng, 100_000)} {benchmark[1]}": [1, 2],
        " ".join(edited_words): [3],
        " ".join(reversed(benchmark[4].split())): [],
        **dict.fromkeys(
            [None, "", "?!", *(generate_prose(rng, 300) for _ in range(30))], []
        ),
    }
    items_df = create_small_dataframe(
        spark,
        [*enumerate(benchmark), (0, benchmark[0]), (40, None), (None, "")],
        "item_id long, text string",
    )
    texts = [*expected, benchmark[0].upper().replace(" ", " ,\n")]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None] * len(texts)), "leaks", "contaminated", "item_id"
    )
    rows = find_leaks(docs_df, items_df, max_index_words=max_index_words).collect()
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        expected[text] for text in texts
    ]
    assert all(
        row.contaminated == bool(row.leaks) and row.item_id == "theirs" for row in rows
    )
    assert tuple(rows[0].leaks[0]) == (0, 0, pytest.approx(1), 1, 1)


def test_short_question_is_flagged_only_with_its_answer(spark):
    # Synthetic benchmark items.
    items = [
        ("q1", "Which river passes Bazomu?", "Lorina"),
        ("q2", "Who built the mill at Cefo?", None),
    ]
    items_df = create_small_dataframe(
        spark, items, "item_id string, question string, answer string"
    )
    texts = [
        f"{items[0][1]} Who knows.",
        f"{items[0][1]} Lorina.",
        "Who built the mill at Cefo",
    ]
    rows = find_leaks(
        documents(spark, texts), items_df, question_col="question", answer_col="answer"
    ).collect()
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [],
        ["q1"],
        ["q2"],
    ]


def test_handles_empty_inputs(spark):
    items_df = create_small_dataframe(
        spark, [(1, "one two three")], "item_id long, text string"
    )
    assert find_leaks(documents(spark, []), items_df).collect() == []
    assert [
        row.contaminated
        for row in find_leaks(documents(spark, ["one"]), items_df.limit(0)).collect()
    ] == [False]

import random
import string
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from helioframe.llm import jaccard_join
from helioframe.llm.components import find_component_roots
from helioframe.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    link_near_duplicates,
)
from helioframe.llm.queries import near_duplicate_groups
from helioframe.operators.reuse import scratch_tables
from helioframe.sources.tables import create_small_dataframe, table_path
from helioframe.specs import load_sql_spec
from tests.llm.support import (
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(ids, texts, similarity="0.8", shingle_words=5):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words + 1, 1))
                if words
            }
        )
    threshold = Fraction(similarity)
    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    for start, doc_id in enumerate(ids):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        yield doc_id, len(shingle_sets[start]), component_id, len(neighbours[start])


def generate_chained_near_duplicates(rng, length, count):
    """Generate a random text followed by variants, each a small edit of an earlier text."""
    variants = [generate_words(rng, length)]
    while len(variants) < count:
        words = list(rng.choice(variants))
        position = rng.choice([len(words), len(words) - 1, rng.randrange(len(words))])
        words[position : position + 1] = generate_words(rng, rng.randint(1, 2))
        variants.append(words)
    return [" ".join(words) for words in variants]


def generate_near_duplicates(rng, length, edit_counts):
    """Yield one variant of a random text per entry in `edit_counts`, with that many words replaced."""
    original = generate_words(rng, length)
    for i, count in enumerate(edit_counts):
        positions = rng.sample(range(length), count)
        yield " ".join(
            f"edit{i}" if position in positions else word
            for position, word in enumerate(original)
        )


@pytest.fixture
def compared_sets(monkeypatch):
    """Record how many sets each join passes to the block comparison step."""
    counts = []
    original_compare = jaccard_join._compare

    def compare_spy(candidates_df, threshold):
        counts.append(candidates_df.count())
        return original_compare(candidates_df, threshold)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    return counts


def test_links_match_brute_force_for_varied_clusters_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
        "same",
        "same",
    ]
    for length, count in ((8, 12), (20, 20), (58, 25), (70, 25), (150, 40), (8_000, 2)):
        texts += generate_chained_near_duplicates(rng, length, count)
    texts += [
        " ".join(["a shared line of eight words in all", *generate_words(rng, size)])
        for size in range(20)
    ]
    ids = [
        None,
        1,
        2,
        None,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        *rng.sample(range(100, 999), len(texts) - 11),
    ]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "size", "node", "set", "text_key", "component_id"
    )
    rows = link_near_duplicates(docs, block_sets=8).collect()
    assert Counter(map(tuple, rows)) == Counter(brute_force(ids, texts))


def test_dense_clusters_with_outliers_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        *generate_near_duplicates(rng, 150, [0, 0, *[1] * 25, *[2, 3, 4, 6] * 8]),
        *generate_near_duplicates(rng, 99, [1] * 30),
    ]
    texts += texts[5:9]
    ids = rng.sample(range(999), len(texts))
    docs = documents(spark, texts, ids)
    expected = sorted(brute_force(ids, texts))
    assert (
        sorted(map(tuple, link_near_duplicates(docs, block_sets=8).collect()))
        == expected
    )
    deduplicated_rows = drop_near_duplicates(docs, block_sets=8).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {component for _, _, component, _ in expected}
    )


def test_counts_links_in_dense_cluster_without_comparisons(spark, compared_sets):
    original = " ".join(generate_words(random.Random(6), 100))
    docs = documents(spark, [f"{original} visitor{i}" for i in range(2_000)])
    assert {tuple(row[2:]) for row in link_near_duplicates(docs).collect()} == {
        (0, 1_999)
    }
    assert compared_sets == [0]


def test_deduplicates_star_cluster_without_comparisons(spark, compared_sets):
    rng = random.Random(7)
    original = " ".join(generate_words(rng, 100))
    suffixes = [
        " ".join(f"note{i}-{position}" for position in range(20)) for i in range(2_000)
    ]
    docs = documents(
        spark, [*(f"{original} {suffix}" for suffix in suffixes), original]
    )
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    assert compared_sets == [0]


def test_near_duplicate_groups_match_sql_spec(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            load_sql_spec("near_duplicate_groups")
        ).to_arrow_table()
    assert any(expected["n_links"].to_pylist())
    assert_same_rows(near_duplicate_groups(spark, medium_dir), expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    duplicate_text, unique_text, null_id_text, shared_id_text = (
        " ".join(generate_words(rng, 60)) for _ in range(4)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, f"{duplicate_text} more"),
        (None, duplicate_text),
        (2, unique_text),
        (4, None),
        (5, ""),
    ]
    rows += [
        (None, null_id_text),
        (None, f"{null_id_text} more"),
        (3, shared_id_text),
        (3, f"{shared_id_text} more"),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_clashing_columns(
        documents(spark, texts, ids), "identity", "follower", "leader"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = Counter(
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        [
            (1, duplicate_text),
            (2, unique_text),
            (None, null_id_text),
            (3, shared_id_text),
            (4, None),
            (5, ""),
        ]
    )


@pytest.mark.parametrize("boundary", [0, 5])
def test_links_are_independent_of_size_boundary(spark, boundary):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample(string.ascii_lowercase, rng.randint(1, 9)))
        for _ in range(90)
    ]
    rows = link_near_duplicates(
        documents(spark, texts), 0.5, shingle_words=1, boundary=boundary
    ).collect()
    assert sorted(map(tuple, rows)) == list(brute_force(range(90), texts, "0.5", 1))


def test_size_boundary_prefers_subset_enumeration_while_cheaper_than_inverted_lists(
    spark,
):
    rows = [
        (5, [1, 2, 3], 900.0),
        (10, [1, 2, 3, 4], 40.0),
        (50, list(range(12)), 22.0),
    ]
    assert (
        choose_size_boundary(
            create_small_dataframe(
                spark, rows, "size long, prefix array<long>, list_entries double"
            )
        )
        == 11
    )


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (51, 50)
    ]
    with scratch_tables(spark) as store:
        roots = dict(
            find_component_roots(
                create_small_dataframe(spark, edges, "node long, root long"), store
            ).collect()
        )
    assert roots == {**dict.fromkeys(range(1, 40), 0), 51: 50}


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(documents(spark, [])).collect() == []

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from helioframe.llm import queries
from helioframe.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from helioframe.operators.reuse import materialize
from helioframe.sources.tables import create_small_dataframe
from tests.llm.support import generate_prose, generate_words, with_clashing_columns

RNG = random.Random(1)
PASSAGE = generate_prose(RNG, 70)
ITEM = generate_prose(RNG, 25)
CLEAN_DOCS = {i: generate_prose(RNG, RNG.randint(80, 200)) for i in range(60)}
# Synthetic low-quality and toxic documents.
LOW_QUALITY_DOCS = {
    100
    + i: (
        f"{generate_prose(RNG, 90)} Nitwit."
        if i % 2
        else "### ".join(generate_words(RNG, 90))
    )
    for i in range(30)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1] + " More."}
REPEATED_PASSAGE_DOCS = {
    300: f"{generate_prose(RNG, 90)}<{PASSAGE}>",
    301: f"[{PASSAGE}]{generate_prose(RNG, 90)}",
    302: PASSAGE,
}
CONTAMINATED_DOCS = {400: f"{generate_prose(RNG, 90)} {ITEM}"}
EDGE_CASE_DOCS = {500: None, 501: "", 502: generate_prose(RNG, 30_000)}
ALL_DOCS = (
    CLEAN_DOCS
    | LOW_QUALITY_DOCS
    | DUPLICATE_DOCS
    | REPEATED_PASSAGE_DOCS
    | CONTAMINATED_DOCS
    | EDGE_CASE_DOCS
)


def write_corpus(spark, output_dir, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).coalesce(
            1
        ).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    docs = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in ALL_DOCS.items()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(45)] + [
        (100 + i, i % 2, i % 2) for i in range(24)
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        output_dir,
        documents=[*docs, docs[5]],
        labels=labels,
        benchmark=[(1, ITEM)],
    )


def test_each_stage_removes_expected_content(spark, corpus_dir):
    trimmed_docs = {
        doc_id: REPEATED_PASSAGE_DOCS[doc_id].replace(PASSAGE, "")
        for doc_id in (300, 301)
    }
    expected_by_stage = [
        CLEAN_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
        | EDGE_CASE_DOCS,
        CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS | EDGE_CASE_DOCS,
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS | EDGE_CASE_DOCS,
        CLEAN_DOCS | trimmed_docs | EDGE_CASE_DOCS,
    ]
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    for stage_idx, (_, stage) in enumerate(corpus_pipeline.PIPELINE_STAGES):
        input_df = with_clashing_columns(
            docs_df, "kept", "leaks", "start", "kept_bytes"
        )
        docs_df = materialize(stage(spark, input_df, corpus_dir))
        rows = docs_df.collect()
        if stage_idx < len(expected_by_stage):
            assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
            assert {row.doc_id: row.text for row in rows} == expected_by_stage[
                stage_idx
            ]
            assert len(rows) == len(expected_by_stage[stage_idx]) + (stage_idx == 0)
            assert all(row.n_chars == len(row.text or "") for row in rows)
    assert {row.doc_id for row in rows} == set(expected_by_stage[-1])
    assert all(
        zlib.crc32(row.token_ids) == row.ids_crc32 and row.offset + row.length <= 2048
        for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []


def test_manifests_include_text_checksums(spark, corpus_dir):
    for row in queries.shard_manifest(spark, corpus_dir).collect():
        text_bytes = (ALL_DOCS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "key",
        )
        assert row.grown_shard in (row.shard, 16)

    removal_stats = {
        row.doc_id: tuple(row[1:])
        for row in queries.repeat_removal_stats(spark, corpus_dir).collect()
    }
    remaining_bytes = REPEATED_PASSAGE_DOCS[300].replace(PASSAGE, "").encode()
    sizes = len(REPEATED_PASSAGE_DOCS[300].encode()), len(PASSAGE.encode())
    # Only 68 of the passage's 70 words match, because the brackets become part of the first and last words.
    assert removal_stats[300] == (
        *sizes,
        1,
        hashlib.sha256(remaining_bytes).hexdigest(),
        68,
        True,
    )
    assert removal_stats[500] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), 0, False)


def test_reports_repeated_passage_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        f"five {at_limit} six",
        f"seven {at_limit} eight",
    ]
    docs = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    rows = sorted(
        queries.repeat_removal_stats(
            spark, write_corpus(spark, tmp_path, documents=docs)
        ).collect()
    )
    actual = [
        (row.n_removed, row.n_passage_words, row.has_repeated_passage) for row in rows
    ]
    assert actual == [(0, 51, True), (0, 51, True), (0, 0, False), (0, 0, False)]

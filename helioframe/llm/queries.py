"""Queries that run each corpus operator with production settings on its full input table (see ``tables``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.decontamination import find_leaks
from helioframe.llm.frames import text_or_empty
from helioframe.llm.jaccard_join import link_near_duplicates
from helioframe.llm.license_scan import scan_licenses
from helioframe.llm.main_text import extract_main_text
from helioframe.llm.packing import chunk_documents, assign_chunks_to_sequences
from helioframe.llm.quality_classifier import (
    QualityGradeModel,
    fit_grade_model,
    grade_documents,
)
from helioframe.llm.quality_rules import apply_quality_rules
from helioframe.llm.repeated_spans import remove_repeated_spans
from helioframe.llm.sharding import assign_shards, shard_for_key
from helioframe.llm.tables import read_corpus_table
from helioframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    looks_like_spam,
)

SHARDS = 16
PASSAGE_WORDS = 51
TOXIC_GRADE, JUNK_GRADE, CLEAN_GRADE = range(3)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    scored = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after scaling to ``num_shards + 1``."""
    text_bytes = text_or_empty("text").cast("binary")
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = shard_for_key("doc_id", num_shards + 1).alias("grown_shard")
    sharded = assign_shards(entries, num_shards)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary_path
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeat_removal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing repeated 400-byte windows, and a digest of the remaining bytes.

    The last two columns report repeated passages of more than 50 words, including those too short to be removed.
    """
    size = F.octet_length(text_or_empty("text")).cast("long")
    num_words = F.aggregate(
        "repeated_passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        num_words.alias("n_passage_words"),
        (F.size("repeated_passages") > 0).alias("has_repeated_passage"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items, and maximum score and overlaps."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    return find_leaks(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        *(
            F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and the resulting keep decision."""
    docs = read_corpus_table(spark, data_dir, "documents")
    graded = grade_documents(docs, corpus_grade_model(spark, data_dir), CLEAN_GRADE)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def corpus_grade_model(spark: SparkSession, data_dir: str) -> QualityGradeModel:
    """Fit the quality classifier on the corpus, using the grades from ``labels_to_grades``."""
    grades = labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    return fit_grade_model(read_corpus_table(spark, data_dir, "documents"), grades)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map each label to ``doc_id`` and an ordinal ``grade``: toxic, junk or clean, or null if undetermined.

    Toxic is the lowest grade regardless of quality. If it were the middle grade, texts with many insults would
    shrink the weight learned for each insult, and a text with only one would pass.
    """
    toxic = F.col("toxic")
    grade = F.when(toxic == 1, TOXIC_GRADE).when(
        toxic == 0, JUNK_GRADE + F.col("quality")
    )
    return labels.select("doc_id", grade.alias("grade"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and their most restrictive terms."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, based on the URL rules or host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    results = filter_urls(
        pages, looks_like_spam(F.col("url"), F.col("html")), URL_RULES
    )
    return results.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents linked to it."""
    return link_near_duplicates(read_corpus_table(spark, data_dir, "documents"))

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the corpus labels and benchmark.
Its output is written as Parquet to the shared directory and read back as the next stage's ``docs``, so losing an
executor recomputes at most part of one stage. All stages except the last return the ``documents`` schema.

Every stage treats null text as empty but leaves it null, processes long texts without truncation, passes through
nulls in other columns, drops extra columns regardless of name, and returns no rows for empty input. Duplicate rows
pass through the first stage together and are deduplicated in the second.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.decontamination import find_leaks
from helioframe.llm.jaccard_join import drop_near_duplicates
from helioframe.llm.packing import chunk_documents, assign_chunks_to_sequences
from helioframe.llm.quality_classifier import grade_documents
from helioframe.llm.queries import CLEAN_GRADE, corpus_grade_model
from helioframe.llm.repeated_spans import remove_repeated_spans
from helioframe.llm.tables import read_corpus_table
from helioframe.operators.reuse import materialize, scratch_tables
from helioframe.sources.folders import scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Approximate minimum size in bytes of a passage longer than 50 words.
REPEAT_BYTES = 250


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects as low quality or toxic."""
    graded_df = grade_documents(docs, corpus_grade_model(spark, sf_dir), CLEAN_GRADE)
    return graded_df.where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that become empty as a result."""
    deduped_df = remove_repeated_spans(
        docs.select(*DOCUMENT_COLUMNS), REPEAT_BYTES, whole_characters=True
    )
    is_unchanged = F.size("removed_spans") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(remaining_text)
        ),
    }
    return (
        deduped_df.where(is_unchanged | (remaining_text != ""))
        .withColumns(updated_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    flagged_df = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.where(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a sequence."""
    packed_df = assign_chunks_to_sequences(chunk_documents(docs))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    A stage's scratch tables are deleted as soon as its output is written. Intermediate copies of the corpus are
    deleted when the run ends.
    """
    *filter_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materializer:
        for stage in filter_stages:
            with scratch_scope(spark):
                docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))

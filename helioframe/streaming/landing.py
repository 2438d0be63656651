"""Streaming ingestion of CSV files from the landing directory into the silver layer."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from helioframe.operators.joins import join_lookup
from helioframe.operators.prepare import prepare
from helioframe.schema import CALENDAR_DDL, MEASURE_DDL
from helioframe.sources import folders
from helioframe.sources.archive import filter_header_lines, read_lines, restore_files
from helioframe.sources.bronze import stream_typed_csv
from helioframe.streaming.replay import BATCHES, stage_new_sources
from helioframe.streaming.sinks import run_available_now

_SILVER_SCHEMA = (
    f"file_id bigint, {CALENDAR_DDL}, {MEASURE_DDL}, timestamp timestamp_ntz"
)


def stream_bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Restore all archived files to a landing directory, stream them into silver and return the silver table.

    Both ``landing`` and ``silver`` are created under ``path``. A rerun with the same path processes only newly
    archived files and those that an interrupted run did not load.
    """
    path = path or folders.generate_output_path(spark, "ingest")
    lines_df = read_lines(spark, data_dir)
    landing_dir = f"{path}/landing"
    silver_dir = f"{path}/silver"

    def restore_new_files(new_files_df: DataFrame, output_dir: str) -> None:
        restore_files(join_lookup(lines_df, new_files_df, ["file_id"]), output_dir)

    stage_new_sources(lines_df.select("file_id"), landing_dir, restore_new_files)
    files_per_batch = max(math.ceil(filter_header_lines(lines_df).count() / batches), 1)
    run_available_now(maintain_silver(spark, landing_dir, silver_dir, files_per_batch))
    return spark.read.schema(_SILVER_SCHEMA).parquet(silver_dir)


def maintain_silver(
    spark: SparkSession,
    landing_dir: str,
    silver_dir: str,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Append the prepared rows of each CSV file in ``landing_dir`` to ``silver_dir`` exactly once.

    The checkpoint tracks processed files, and Spark's file sink exposes only committed batches to readers.
    """
    df = prepare(stream_typed_csv(spark, landing_dir, files_per_batch=files_per_batch))
    return df.writeStream.format("parquet").options(
        path=silver_dir, checkpointLocation=f"{silver_dir}/_checkpoint"
    )

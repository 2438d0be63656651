"""Replay stored tables as streams for backfills and incremental loads."""

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.reuse import scratch_tables
from helioframe.schema import IRRADIANCE_COLUMNS, MEASURE_COLUMNS
from helioframe.sources import folders
from helioframe.sources.tables import read_table, stream_feed

BATCHES = 3

_MIN_ROWS_PER_TASK = 50_000


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    measures: Collection[str] = MEASURE_COLUMNS,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the feed, dropping all measure columns except irradiance and ``measures``.

    A file stream reads whole files, so each run rewrites all new feed files (identified by path) under
    ``work_dir``, sized to produce about ``batches`` micro-batches.
    """
    unused_cols = [
        name for name in MEASURE_COLUMNS if name not in (*measures, *IRRADIANCE_COLUMNS)
    ]
    feed = read_table(spark, data_dir, "solar_readings")
    file_path = F.col("_metadata.file_path")

    def split_new_files(new_files_df: DataFrame, output_dir: str) -> None:
        paths = [path for (path,) in new_files_df.collect()]
        _write_batch_files(
            feed.where(file_path.isin(paths)).drop(*unused_cols), output_dir, batches
        )

    replay_dir = f"{work_dir}/replay"
    num_files = len(
        folders.list_names(
            spark,
            stage_new_sources(feed.select(file_path), replay_dir, split_new_files),
        )
    )
    files_per_batch = math.ceil(num_files / batches) if num_files >= 2 * batches else 1
    return stream_feed(spark, replay_dir, files_per_batch).drop(*unused_cols)


def stage_new_sources(
    sources_df: DataFrame,
    staging_dir: str,
    write_fn: Callable[[DataFrame, str], object],
) -> str:
    """Call ``write_fn`` to write sources not staged by an earlier run to a new subdirectory of ``staging_dir``.

    A load is committed once its manifest is written next to ``staging_dir``. A load interrupted before that has
    not been streamed either, so the next run rewrites it. Returns the subdirectory of the latest load.
    """
    spark = sources_df.sparkSession
    manifest_dir = f"{staging_dir}-delivered"
    load_id = len(folders.list_names(spark, manifest_dir))
    if load_id and not folders.is_fully_written(spark, f"{manifest_dir}/{load_id}"):
        load_id -= 1
    new_df = sources_df.distinct()
    if load_id:
        staged_df = spark.read.schema(new_df.schema).parquet(
            *(f"{manifest_dir}/{i + 1}" for i in range(load_id))
        )
        new_df = new_df.join(staged_df, new_df.columns, "left_anti")
    with scratch_tables(spark) as materialize:
        new_df = materialize(new_df)
        if not load_id or not new_df.isEmpty():
            load_id += 1
            write_fn(new_df, f"{staging_dir}/{load_id}")
            new_df.write.parquet(f"{manifest_dir}/{load_id}", mode="overwrite")
    return f"{staging_dir}/{load_id}"


def _write_batch_files(feed: DataFrame, output_dir: str, batches: int) -> None:
    """Write one file per core for each micro-batch, or fewer to avoid small files."""
    rows_per_batch = math.ceil(feed.count() / batches)
    num_tasks = min(
        rows_per_batch // _MIN_ROWS_PER_TASK + 1,
        feed.sparkSession.sparkContext.defaultParallelism,
    )
    feed.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
    ).parquet(output_dir, mode="overwrite")

"""Materialization and caching helpers that avoid recomputing intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.schema import quoted
from helioframe.sources.folders import create_scratch_dir, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the result survives executor loss."""
    return _materialize_to_parquet(df, create_scratch_dir(df.sparkSession, "rows"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for the steps of a long job, and delete its output on exit.

    A step's shuffle files are not read again once its result is materialized, so this context enables shuffle
    file cleanup after each action. Peak disk usage is then that of the largest step, not of all steps combined.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with temporary_folder(spark, "steps") as scratch_dir:
            yield lambda df: _materialize_to_parquet(df, f"{scratch_dir}/{uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache a DataFrame in executor memory, spilling to disk, and unpersist it on exit."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


def evaluate_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure expensive columns are evaluated once per row, however often downstream filters reference them.

    Predicate pushdown inlines a column's expression at every reference in a filter. Spark cannot do this with
    generator output, so the columns are passed through a single-row generator as an optimization barrier.
    """
    if not columns:
        return df
    other_columns = [quoted(name) for name in df.columns if name not in columns]
    barrier = F.inline(F.array(F.struct(*map(quoted, columns))))
    return df.select(*other_columns, barrier).select(*map(quoted, df.columns))


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Throughput, speedup and runtime percentiles for logged runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.ranks import cumulative_histogram, quantiles
from helioframe.operators.runs import (
    rate_per_second,
    total_time,
    with_speedup,
    with_throughput,
)
from helioframe.sources.tables import read_table


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total runtime and rows per second for each logged run."""
    return with_throughput(read_table(spark, data_dir, "run_log")).drop(
        "is_baseline", "started_at"
    )


def run_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged run's speedup relative to the baseline of its comparison."""
    runs = with_speedup(with_throughput(read_table(spark, data_dir, "run_log")))
    return runs.select(
        "run_id",
        "comparison_id",
        "variant_name",
        "is_baseline",
        "total_time_s",
        "speedup",
    )


def run_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th-percentile runtime and overall throughput by variant and input size.

    Individual timings are noisy, so completed runs are bucketed by the number of digits in their row count.
    """
    keys = ["variant_name", "size_digits"]
    completed_runs = (
        read_table(spark, data_dir, "run_log")
        .where((F.col("rows_processed") >= 0) & total_time().isNotNull())
        .withColumn("size_digits", F.length(F.col("rows_processed").cast("string")))
    )
    total_rows_processed = F.sum(F.col("rows_processed").cast("double")).alias(
        "processed"
    )
    return (
        cumulative_histogram(completed_runs, keys, total_time(), total_rows_processed)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("runs"),
            *quantiles({"median_total_s": 0.5, "p90_total_s": 0.9}),
            rate_per_second(
                F.sum("processed"), F.sum(F.col("rows") * F.col("value"))
            ).alias("rows_per_second"),
        )
    )

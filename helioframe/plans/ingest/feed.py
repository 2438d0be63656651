"""Prepare readings from the live feed and report ingestion metrics."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.clock import to_minute_number, month_start
from helioframe.functions.solar import is_daylight
from helioframe.operators.prepare import REJECTION_REASONS, rejection_reason
from helioframe.operators.ranks import cumulative_histogram, quantiles
from helioframe.operators.summaries import preview, row_count, shared_working_set
from helioframe.operators.versions import deduplicate_messages
from helioframe.plans.inputs import prepared_readings
from helioframe.sources.tables import read_feed


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows with invalid times or missing or negative irradiance, and add a timestamp column."""
    return prepared_readings(spark, data_dir).drop("received_at")


def prepared_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid feed rows, including nighttime readings and duplicates."""
    return row_count(prepared_readings(spark, data_dir))


def prepared_preview(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the earliest ``count`` prepared readings along with the total row count."""
    return preview(prepared_readings(spark, data_dir), count)


def working_set(
    spark: SparkSession,
    data_dir: str,
    *,
    analyses: Iterable[Callable[[DataFrame], object]] = (),
    by_month: bool = False,
) -> DataFrame:
    """Return the nine analysis columns of the prepared readings.

    Each callable in ``analyses`` receives the same cached DataFrame, so the source is scanned once. The cache
    is released afterwards, even if an analysis fails. ``by_month`` partitions the rows by month.
    """
    with shared_working_set(
        prepared_readings(spark, data_dir), by_month=by_month
    ) as df:
        for analysis in analyses:
            analysis(df)
    return df


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per site and arrival month by outcome: rejection reason, night or daylight."""
    outcome = F.coalesce(
        rejection_reason(),
        F.when(is_daylight(), "daylight_rows").otherwise("night_rows"),
    )
    outcomes = (*REJECTION_REASONS, "night_rows", "daylight_rows")
    return (
        read_feed(spark, data_dir)
        .withColumn("outcome", outcome)
        .groupBy("site_id", month_start(F.col("received_at")).alias("arrival_month"))
        .agg(
            F.count("*").alias("raw_rows"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
        .withColumn("rows_processed", F.col("night_rows") + F.col("daylight_rows"))
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival latency of valid messages, in whole minutes, per site and arrival month.

    Tail latency shows how long late data keeps changing a month of silver. ``early_messages`` counts messages
    received before their event time, which suggests that a station's clock runs ahead.
    """
    keys = ["site_id", "arrival_month"]
    arrival = F.col("received_at")
    messages = deduplicate_messages(prepared_readings(spark, data_dir)).withColumn(
        "arrival_month", month_start(arrival)
    )
    return (
        cumulative_histogram(
            messages,
            keys,
            to_minute_number(arrival) - to_minute_number(F.col("timestamp")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("messages"),
            F.sum(F.when(F.col("value") < 0, F.col("rows")).otherwise(0)).alias(
                "early_messages"
            ),
            *quantiles({"p50_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}),
            F.max("value").alias("max_minutes"),
        )
    )

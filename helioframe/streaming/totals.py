"""Streaming aggregations that maintain the monthly profile and humidity correlations from running sums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from helioframe.functions.solar import is_daylight
from helioframe.functions.statistics import means
from helioframe.operators.correlation import correlate_by, order_by_strength
from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.summaries import PROFILE_MEASURES
from helioframe.schema import HUMIDITY_FEATURES, COLUMN_LABELS
from helioframe.sources.folders import generate_output_path
from helioframe.sources.tables import create_small_dataframe
from helioframe.sources.versioned import VersionedTable
from helioframe.streaming.replay import replay_feed
from helioframe.streaming.sinks import run_available_now, publish_aggregate

_HUMIDITY = "relative_humidity"
_CORRELATION_COLUMN = f"correlation_with_{_HUMIDITY}"


def stream_monthly_profile(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Stream the feed into the monthly daylight profile table, and return its final state."""
    table = profile_table(spark, path or generate_output_path(spark, "profile"))
    run_available_now(
        maintain_profile(
            replay_feed(spark, data_dir, table.path, PROFILE_MEASURES), table
        )
    )
    return table.read()


def profile_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the profile table, with one row per calendar month."""
    avg_cols_ddl = ", ".join(f"avg_{name} double" for name in PROFILE_MEASURES)
    return VersionedTable(spark, path, f"month int, rows bigint, {avg_cols_ddl}")


def maintain_profile(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Publish the cumulative monthly profile after each micro-batch."""
    by_month = filter_valid_readings(feed).where(is_daylight()).groupBy("month")
    return publish_aggregate(
        by_month.agg(F.count("*").alias("rows"), *means(*PROFILE_MEASURES)), table
    )


def stream_humidity_correlations(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Stream the feed into the humidity correlation table, and return all eight features ranked by strength."""
    table = correlation_table(
        spark, path or generate_output_path(spark, "correlations")
    )
    run_available_now(
        maintain_correlations(
            replay_feed(spark, data_dir, table.path, (_HUMIDITY, *HUMIDITY_FEATURES)),
            table,
        )
    )
    features_df = create_small_dataframe(
        spark, [(COLUMN_LABELS[name],) for name in HUMIDITY_FEATURES], "feature string"
    )
    return order_by_strength(
        features_df.join(table.read(), "feature", "left").fillna({"pairs": 0}),
        _CORRELATION_COLUMN,
    )


def correlation_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the correlation table, with one row per feature once a valid reading has been processed."""
    schema = f"feature string, pairs bigint, {_CORRELATION_COLUMN} double, abs_correlation double"
    return VersionedTable(spark, path, schema)


def maintain_correlations(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Publish the cumulative correlations after each micro-batch."""
    correlations_df = (
        correlate_by(filter_valid_readings(feed), [], _HUMIDITY, HUMIDITY_FEATURES)
        .withColumnRenamed("correlation", _CORRELATION_COLUMN)
        .withColumn("abs_correlation", F.abs(_CORRELATION_COLUMN))
    )
    return publish_aggregate(correlations_df, table)

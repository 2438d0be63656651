"""Per-site irradiance and weather aggregates over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from helioframe.functions.clock import from_hour_number, hour_number
from helioframe.functions.numeric import snap_to_zero
from helioframe.functions.statistics import sums_and_counts
from helioframe.operators.prepare import filter_valid_readings
from helioframe.sources.folders import generate_output_path
from helioframe.sources.versioned import VersionedTable
from helioframe.streaming.replay import replay_feed
from helioframe.streaming.sinks import apply_batches, run_available_now

WINDOW_HOURS = 3

_KEYS = ["site_id", "window_start", "window_end"]
_MEASURES = ("ghi", "temperature", "relative_humidity")
_ADDITIVE_COLUMNS = [
    "rows",
    *(f"{stat}_{name}" for name in _MEASURES for stat in ("sum", "count")),
]
_SCHEMA = (
    "site_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, max_ghi double, "
    + ", ".join(f"sum_{name} double, count_{name} bigint" for name in _MEASURES)
)


def stream_site_windows(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Stream the feed into three-hour windows per site with a one-hour slide, and return all windows."""
    table = window_table(spark, path or generate_output_path(spark, "windows"))
    run_available_now(
        maintain_windows(replay_feed(spark, data_dir, table.path, _MEASURES), table)
    )
    return compute_window_means(table.read())


def window_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the window table. It stores sums and counts so that late readings can be added incrementally."""
    return VersionedTable(
        spark, path, _SCHEMA, month_of="window_start", combine=_merge_partial_aggregates
    )


def compute_window_means(windows_df: DataFrame) -> DataFrame:
    """Replace each window's sums and counts with means."""
    avg_cols = (
        snap_to_zero(F.try_divide(f"sum_{name}", f"count_{name}")).alias(f"avg_{name}")
        for name in _MEASURES
    )
    return windows_df.select(*_KEYS, "rows", "max_ghi", *avg_cols)


def maintain_windows(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Add each micro-batch to its windows, pre-aggregating by hour so that only hourly rows are fanned out."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.groupBy("site_id", "hour").agg(
            F.count("*").alias("rows"),
            F.max("ghi").alias("max_ghi"),
            *sums_and_counts(*_MEASURES),
        )
        window = F.window(
            from_hour_number(F.col("hour")), f"{WINDOW_HOURS} hours", "1 hour"
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        table.append(
            hourly_df.withColumn("window", window).withColumns(bounds), batch_id
        )

    valid_df = filter_valid_readings(feed).select(
        "site_id", hour_number(F.col("timestamp")).alias("hour"), *_MEASURES
    )
    return apply_batches(valid_df, table, append_batch)


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    sum_cols = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return parts.groupBy(*_KEYS).agg(F.max("max_ghi").alias("max_ghi"), *sum_cols)

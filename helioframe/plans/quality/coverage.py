"""Completeness, gap and duplicate checks for each station's time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.clock import (
    MINUTES_PER_DAY,
    from_minute_number,
    to_minute_number,
)
from helioframe.operators.series import find_gaps
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import MEASURE_COLUMNS
from helioframe.sources.tables import read_table


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of valid to expected readings for each registered station, over its active days.

    The minutes observed in each hour are stored as a bitmask, which gives an exact distinct count without
    shuffling individual minutes.
    """
    hourly_coverage = (
        prepared_readings(spark, data_dir)
        .groupBy("station_id", "year", "month", "day", "hour")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, minute)")).alias("minutes_seen"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    station_coverage = hourly_coverage.groupBy("station_id").agg(
        F.sum(F.bit_count("minutes_seen")).alias("present"),
        F.count_distinct("year", "month", "day").alias("active_days"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    )
    covered_minutes = F.col("present") * F.col("interval_minutes")
    return (
        _read_station_intervals(spark, data_dir)
        .join(station_coverage, "station_id", "left")
        .withColumn(
            "completeness", covered_minutes / (MINUTES_PER_DAY * F.col("active_days"))
        )
        .drop("interval_minutes")
        .fillna({"present": 0, "active_days": 0})
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than each station's reporting interval and count the missing readings in each gap."""
    readings = prepared_readings(spark, data_dir).withColumn(
        "position", to_minute_number(F.col("timestamp"))
    )
    max_steps = _read_station_intervals(spark, data_dir).withColumnRenamed(
        "interval_minutes", "max_step"
    )
    gap_minutes = F.col("later") - F.col("earlier")
    return find_gaps(readings, ["station_id"], "position", max_steps).select(
        "station_id",
        from_minute_number(F.col("earlier")).alias("gap_start"),
        from_minute_number(F.col("later")).alias("gap_end"),
        gap_minutes.alias("gap_minutes"),
        (F.ceil(gap_minutes / F.col("max_step")) - 1).alias("missing_readings"),
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, messages and distinct versions of each station-minute with more than one valid row.

    A single version means the rows are harmless duplicates. Counting in stages lets every step use partial
    aggregation, regardless of how many rows a minute has.
    """
    keys = ["station_id", "timestamp"]
    messages = (
        prepared_readings(spark, data_dir)
        .groupBy(*keys, *MEASURE_COLUMNS, "reading_id")
        .count()
    )
    versions = messages.groupBy(*keys, *MEASURE_COLUMNS).agg(
        F.sum("count").alias("rows"), F.count("*").alias("messages")
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("versions"),
            F.min("ghi").alias("min_ghi"),
            F.max("ghi").alias("max_ghi"),
        )
        .where(F.col("rows") > 1)
    )


def _read_station_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting interval in minutes, or null if it is missing or not positive."""
    interval = F.col("interval_minutes")
    stations = read_table(spark, data_dir, "solar_stations")
    return stations.select(
        "station_id", F.when(interval > 0, interval).alias("interval_minutes")
    )

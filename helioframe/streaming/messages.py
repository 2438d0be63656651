"""Streaming tables of deduplicated messages and the latest reading per station."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from helioframe.functions.clock import from_hour_number, hour_number
from helioframe.functions.numeric import any_of
from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.reuse import cached
from helioframe.operators.versions import (
    ARRIVAL_ORDER,
    deduplicate_messages,
    get_latest_per_group,
)
from helioframe.schema import MEASURE_DDL
from helioframe.sources.folders import generate_output_path
from helioframe.sources.versioned import VersionedTable
from helioframe.streaming.replay import replay_feed
from helioframe.streaming.sinks import apply_batches, run_available_now

LATENESS_THRESHOLD = timedelta(minutes=60)
SILENCE_THRESHOLD = timedelta(hours=24)

_MAX_TIME_RANGES = 32

_MESSAGE_SCHEMA = (
    "reading_id bigint, site_id bigint, station_id bigint, timestamp timestamp_ntz, "
    f"received_at timestamp_ntz, is_late boolean, {MEASURE_DDL}"
)
_LATEST_SCHEMA = (
    "station_id bigint, reading_id bigint, timestamp timestamp_ntz, received_at timestamp_ntz, "
    "ghi double, temperature double, relative_humidity double, wind_speed double"
)


def stream_deduplicate_readings(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Stream the feed into a deduplicated table of valid messages, flagging late arrivals."""
    table = message_table(spark, path or generate_output_path(spark, "messages"))
    run_available_now(
        maintain_messages(replay_feed(spark, data_dir, table.path), table)
    )
    return table.read()


def message_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the message table, partitioned by month of first arrival."""
    return VersionedTable(spark, path, _MESSAGE_SCHEMA, month_of="received_at")


def maintain_messages(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Append each micro-batch's new messages, dropping duplicates regardless of how old the original is.

    Duplicates share ``received_at``, so only stored rows around the batch's arrival hours need to be read.
    """

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            arrivals = (
                batch_df.select(table.period(), hour_number(F.col("received_at")))
                .distinct()
                .collect()
            )
            if arrivals:
                periods, hours = zip(*arrivals)
                existing_df = table.read(set(map(str, periods))).where(
                    _build_arrival_range_filter(sorted(hours))
                )
                table.append(
                    _exclude_seen_messages(deduplicate_messages(batch_df), existing_df),
                    batch_id,
                )

    messages_df = filter_valid_readings(feed).withColumn(
        "is_late", F.col("received_at") - F.col("timestamp") > LATENESS_THRESHOLD
    )
    return apply_batches(messages_df.select(*table.columns), table, append_new_messages)


def stream_station_latest(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Stream the feed into a table of the latest valid reading per station, and flag silent stations."""
    table = latest_table(spark, path or generate_output_path(spark, "latest"))
    run_available_now(
        maintain_latest(replay_feed(spark, data_dir, table.path, table.columns), table)
    )
    return with_silence_flag(table.read()).drop("received_at")


def latest_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of latest readings, with one row per station."""

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return get_latest_per_group(df, ["station_id"], ["timestamp", *ARRIVAL_ORDER])

    return VersionedTable(spark, path, _LATEST_SCHEMA, combine=get_latest_readings)


def maintain_latest(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Upsert the latest reading per station by event time. Older readings that arrive late have no effect."""
    return apply_batches(
        filter_valid_readings(feed).select(*table.columns), table, table.append
    )


def with_silence_flag(latest_df: DataFrame) -> DataFrame:
    """Add ``is_silent``, true if a station's latest reading is over a day older than the network's latest."""
    max_timestamp = latest_df.agg(F.max("timestamp")).scalar()
    return latest_df.withColumn(
        "is_silent", max_timestamp - F.col("timestamp") > SILENCE_THRESHOLD
    )


def _build_arrival_range_filter(hours: list[int]) -> Column:
    """Build a filter of a few ``received_at`` ranges that cover the sorted hours and skip the largest gaps."""
    gaps = sorted(
        (pair for pair in pairwise(hours) if pair[1] - pair[0] > 1),
        key=lambda pair: pair[0] - pair[1],
    )
    bounds = [
        hours[0],
        *(hour for gap in sorted(gaps[: _MAX_TIME_RANGES - 1]) for hour in gap),
        hours[-1],
    ]
    received_at = F.col("received_at")
    return any_of(
        (received_at >= from_hour_number(F.lit(first)))
        & (received_at < from_hour_number(F.lit(last + 1)))
        for first, last in zip(bounds[::2], bounds[1::2])
    )


def _exclude_seen_messages(messages_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop already stored messages. Uses a left join because Spark would push an anti join below deduplication."""
    existing_ids_df = existing_df.select("reading_id", F.lit(True).alias("is_stored"))
    return messages_df.join(existing_ids_df, "reading_id", "left").where(
        F.isnull("is_stored")
    )

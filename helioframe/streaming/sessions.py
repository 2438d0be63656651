"""Sessionization of each station's readings into continuous periods of direct sunshine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from helioframe.functions.clock import from_minute_number, to_minute_number
from helioframe.functions.numeric import at_least
from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.series import merge_intervals
from helioframe.sources.folders import generate_output_path
from helioframe.sources.versioned import VersionedTable
from helioframe.streaming.replay import replay_feed
from helioframe.streaming.sinks import apply_batches, run_available_now

# The World Meteorological Organization's direct irradiance threshold for sunshine, in W/m².
SUNSHINE_DNI = 120
MAX_PAUSE_MINUTES = 60

_AGGREGATIONS = {"rows": F.sum, "sum_dni": F.sum, "max_ghi": F.max}
_SCHEMA = (
    "station_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "rows bigint, sum_dni double, max_ghi double"
)


def stream_sunshine_sessions(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Stream the feed into sunshine sessions with a maximum gap of one hour, and return all sessions."""
    table = session_table(spark, path or generate_output_path(spark, "sessions"))
    run_available_now(
        maintain_sessions(replay_feed(spark, data_dir, table.path, measures=()), table)
    )
    return compute_session_means(table.read())


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the session table, partitioned by the month of ``session_end``."""
    return VersionedTable(
        spark,
        path,
        _SCHEMA,
        month_of="session_end",
        combine=_merge_sessions,
        across_periods=True,
    )


def compute_session_means(sessions: DataFrame) -> DataFrame:
    """Replace each session's DNI sum with its mean."""
    avg_dni = (F.col("sum_dni") / F.col("rows")).alias("avg_dni")
    return sessions.select(
        "station_id", "session_start", "session_end", "rows", avg_dni, "max_ghi"
    )


def maintain_sessions(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Start, extend or merge sessions for each sunshine reading, regardless of how late it arrives."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_minute_df = batch_df.groupBy(
            "station_id", F.col("timestamp").alias("session_start")
        ).agg(
            F.count("*").alias("rows"),
            F.sum("dni").alias("sum_dni"),
            F.max("ghi").alias("max_ghi"),
        )
        table.append(
            per_minute_df.withColumn("session_end", F.col("session_start")), batch_id
        )

    sunshine_df = filter_valid_readings(feed).where(at_least("dni", SUNSHINE_DNI))
    return apply_batches(
        sunshine_df.select("station_id", "timestamp", "dni", "ghi"), table, append_batch
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    bounds = ("start", "end")
    intervals_df = sessions.withColumns(
        {bound: to_minute_number(F.col(f"session_{bound}")) for bound in bounds}
    )
    merged_df = merge_intervals(
        intervals_df, ["station_id"], MAX_PAUSE_MINUTES, _AGGREGATIONS
    )
    return merged_df.withColumns(
        {f"session_{bound}": from_minute_number(F.col(bound)) for bound in bounds}
    )

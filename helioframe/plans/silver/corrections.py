"""Upsert corrections into a silver table that holds the latest reading per station and minute."""

from pyspark.sql import DataFrame, SparkSession

from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.versions import current_versions
from helioframe.plans.silver.arrivals import split_by_arrival
from helioframe.schema import MEASURE_DDL
from helioframe.sources.folders import generate_output_path
from helioframe.sources.tables import read_feed
from helioframe.sources.versioned import VersionedTable

_SCHEMA = (
    "station_id bigint, timestamp timestamp_ntz, site_id bigint, reading_id bigint, "
    f"received_at timestamp_ntz, {MEASURE_DDL}"
)


def silver_corrections_upsert(
    spark: SparkSession, data_dir: str, *, silver: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the table in batches, in arrival order, and return the resulting rows."""
    table = corrected_table(spark, silver or generate_output_path(spark, "silver"))
    for batch in split_by_arrival(read_feed(spark, data_dir), batches):
        upsert_readings(table, batch)
    return table.read()


def corrected_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of current readings at ``path``, partitioned by measurement month."""
    return VersionedTable(
        spark, path, _SCHEMA, month_of="timestamp", combine=current_versions
    )


def upsert_readings(table: VersionedTable, feed: DataFrame) -> None:
    """Upsert readings by station and minute, writing only the rows of ``feed`` (merge-on-read).

    The latest valid message replaces the entire row, so batches can be replayed or arrive out of order.
    """
    table.append(filter_valid_readings(feed))

"""Schemas and readers for a station network's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helioframe.schema import CALENDAR_COLUMNS, MEASURE_DDL

_FEED_CALENDAR_RENAMES = {f"obs_{part}": part for part in CALENDAR_COLUMNS}
_FEED_CALENDAR_DDL = ", ".join(f"{name} int" for name in _FEED_CALENDAR_RENAMES)

TABLE_SCHEMAS = {
    "solar_readings": (
        "reading_id bigint, site_id bigint, station_id bigint, received_at timestamp_ntz, "
        f"{_FEED_CALENDAR_DDL}, {MEASURE_DDL}"
    ),
    "bronze_lines": "file_id bigint, line_no bigint, line_text string",
    "bronze_files": "file_id bigint, station_id bigint, file_name string, received_at timestamp_ntz",
    "solar_stations": (
        "station_id bigint, site_id bigint, station_name string, interval_minutes int, notes string"
    ),
    "solar_sites": (
        "site_id bigint, site_name string, climate_zone string, "
        "latitude double, longitude double, elevation_m double"
    ),
    "run_log": (
        "run_id bigint, comparison_id bigint, variant_name string, is_baseline boolean, "
        "started_at timestamp_ntz, rows_processed bigint, load_time_s double, processing_time_s double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw live feed, renaming its calendar columns to match the CSV exports."""
    return read_table(spark, data_dir, "solar_readings").withColumnsRenamed(
        _FEED_CALENDAR_RENAMES
    )


def stream_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed's Parquet files as they arrive in ``input_dir``, with the same schema as ``read_feed``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["solar_readings"]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir).withColumnsRenamed(_FEED_CALENDAR_RENAMES)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

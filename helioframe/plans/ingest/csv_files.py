"""Load and clean CSV exports into prepared readings.

``load_prepared`` and ``build_silver`` work on any directory of CSV files. The jobs run them on the files restored
from the line archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from helioframe.operators.prepare import (
    filter_valid_readings,
    normalize_columns,
    prepare,
)
from helioframe.schema import PLACEHOLDER_HEADER, RAW_SCHEMA
from helioframe.sources.archive import (
    read_lines,
    restore_files,
    restore_compacted_files,
    restore_records,
)
from helioframe.sources.bronze import read_csv_by_header, read_typed_csv, require_bronze
from helioframe.sources.folders import generate_output_path
from helioframe.sources.silver import read_silver, write_silver


def load_prepared(
    spark: SparkSession,
    bronze: str,
    *,
    use_schema: bool = True,
    keep_unknown: bool = False
) -> DataFrame:
    """Read and clean CSV files, mapping columns by position if ``use_schema`` is set and by header otherwise.

    ``keep_unknown`` also maps by header, and retains columns outside the declared schema with inferred types.
    """
    require_bronze(spark, bronze)
    if use_schema and not keep_unknown:
        return prepare(read_typed_csv(spark, bronze))
    return filter_valid_readings(
        read_csv_by_header(spark, bronze, keep_unknown=keep_unknown)
    )


def build_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    mode: str = "overwrite",
    *,
    use_schema: bool = True
) -> DataFrame:
    """Clean CSV files into a Parquet table, in one pass without a shuffle, and return the table."""
    return read_silver(
        spark,
        write_silver(load_prepared(spark, bronze, use_schema=use_schema), silver, mode),
    )


def csv_typed_scan(
    spark: SparkSession, data_dir: str, *, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Read all CSV records, including invalid ones, with the declared schema and their source file ID."""
    records = read_typed_csv(
        spark, restore_files(read_lines(spark, data_dir)), schema, with_file_id=True
    )
    return normalize_columns(records.withColumnRenamed(PLACEHOLDER_HEADER, "filler"))


def load_and_prepare_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prepared readings from all CSV files, mapping columns by each file's header."""
    return load_prepared(
        spark, restore_compacted_files(read_lines(spark, data_dir)), use_schema=False
    )


def bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    *,
    silver: str | None = None,
    mode: str = "overwrite"
) -> DataFrame:
    """Clean all CSV files, write them to the silver table and read the table back.

    ``mode`` is the save mode used if the table exists: overwrite, append, ignore or error.
    """
    bronze = restore_records(read_lines(spark, data_dir))
    return build_silver(
        spark, bronze, silver or generate_output_path(spark, "silver"), mode
    )

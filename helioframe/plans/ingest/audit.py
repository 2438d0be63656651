"""Audit the CSV exports for malformed lines, rejected records and mismatches with the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.cells import is_blank
from helioframe.operators.joins import join_lookup
from helioframe.operators.prepare import (
    is_valid,
    filter_valid_readings,
    rejection_reason,
)
from helioframe.operators.tasks import repartition_by_row_count
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import (
    COLUMN_TYPES,
    IRRADIANCE_COLUMNS,
    PREPARED_COLUMNS,
    RAW_SCHEMA,
)
from helioframe.sources.archive import read_lines, filter_record_lines
from helioframe.sources.bronze import parse_lines
from helioframe.sources.folders import generate_output_path
from helioframe.sources.silver import write_silver
from helioframe.sources.tables import read_feed, read_table


def bronze_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    quarantine: str | None = None,
    silver: str | None = None
) -> DataFrame:
    """Write valid records to silver and quarantine the rest with their file, line number and rejection reason.

    Overwrites both tables and returns the quarantine table.
    """
    quarantine = quarantine or generate_output_path(spark, "quarantine")
    records = parse_lines(filter_record_lines(read_lines(spark, data_dir)))

    rejected = records.select(
        "file_id", "line_no", rejection_reason().alias("reason"), "line_text"
    )
    rejected.where(F.col("reason").isNotNull()).write.parquet(
        quarantine, mode="overwrite"
    )
    write_silver(
        filter_valid_readings(records).select(*PREPARED_COLUMNS),
        silver or generate_output_path(spark, "silver"),
    )
    return spark.read.schema(rejected.schema).parquet(quarantine)


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed lines, unparseable cells and valid rows in each bronze file."""
    blank = is_blank(F.col("line_text"))
    cell_count = F.size("cells")
    bad_cells = sum(
        F.when((F.get("cells", index) != "") & F.isnull(name), 1).otherwise(0)
        for index, name in enumerate(COLUMN_TYPES)
    )
    counts = (
        parse_lines(read_lines(spark, data_dir).where(F.col("line_no") != 1))
        .groupBy("file_id")
        .agg(
            F.count_if(~blank).alias("data_lines"),
            F.count_if(blank).alias("blank_lines"),
            F.count_if(~blank & (cell_count < len(COLUMN_TYPES))).alias("short_lines"),
            F.count_if(cell_count > len(RAW_SCHEMA)).alias("long_lines"),
            F.sum(F.when(~blank, bad_cells)).alias("bad_cells"),
            F.count_if(is_valid()).alias("kept_rows"),
        )
    )
    return (
        _read_file_stations(spark, data_dir).join(counts, "file_id", "left").fillna(0)
    )


def bronze_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exports with the feed, counting export-only, feed-only, matching and differing minutes per station.

    A minute matches if both sources have the same set of (GHI, DNI, DHI) tuples for it.
    """
    columns = ["timestamp", *IRRADIANCE_COLUMNS]
    lines = read_lines(spark, data_dir)
    records = filter_valid_readings(parse_lines(filter_record_lines(lines))).select(
        "file_id", *columns
    )
    exported = join_lookup(records, _read_file_stations(spark, data_dir), ["file_id"])
    combined = exported.select(
        "station_id", *columns, F.lit(True).alias("is_export")
    ).union(
        prepared_readings(spark, data_dir).select("station_id", *columns, F.lit(False))
    )

    # Grouping keys are nearly unique, so partial aggregation would buffer every row without reducing the shuffle.
    partitioned = repartition_by_row_count(
        combined,
        ["station_id", "timestamp"],
        lines.count() + read_feed(spark, data_dir).count(),
    )
    in_files = F.col("in_files")
    in_feed = F.col("in_feed")
    is_match = F.col("agree")
    distinct_readings = partitioned.groupBy("station_id", *columns).agg(
        F.bool_or("is_export").alias("in_files"),
        F.bool_or(~F.col("is_export")).alias("in_feed"),
    )
    minute_status = distinct_readings.groupBy("station_id", "timestamp").agg(
        F.bool_or(in_files).alias("in_files"),
        F.bool_or(in_feed).alias("in_feed"),
        F.bool_and(in_files & in_feed).alias("agree"),
    )
    return minute_status.groupBy("station_id").agg(
        F.count_if(~in_feed).alias("only_files"),
        F.count_if(~in_files).alias("only_feed"),
        F.count_if(is_match).alias("matching"),
        F.count_if(in_files & in_feed & ~is_match).alias("differing"),
    )


def _read_file_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_files").select("file_id", "station_id")

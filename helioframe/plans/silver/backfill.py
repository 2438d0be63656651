"""Backfill readings missing from the live feed using the CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.versions import get_latest_per_group
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import MEASURE_COLUMNS
from helioframe.sources.archive import (
    filter_header_lines,
    read_lines,
    filter_record_lines,
)
from helioframe.sources.bronze import parse_lines_by_header
from helioframe.sources.folders import generate_output_path
from helioframe.sources.silver import read_silver, write_silver
from helioframe.sources.tables import read_table


def silver_backfill_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    silver: str | None = None,
    counts: str | None = None
) -> DataFrame:
    """Merge the feed and the exports into one reading per station and minute, tagged with its source.

    The feed takes precedence over the files; within a source, the latest arrival is kept. ``silver`` is overwritten
    with these rows, and ``counts`` with each station's row count per source.
    """
    lines = read_lines(spark, data_dir)
    files = read_table(spark, data_dir, "bronze_files").select(
        "file_id", "station_id", "received_at"
    )
    headers = filter_header_lines(lines).drop("line_no").join(files, "file_id")
    file_rows = filter_valid_readings(
        parse_lines_by_header(filter_record_lines(lines), headers)
    )

    def tag_source(
        df: DataFrame, source: str, id_column: str, *extra_columns: str
    ) -> DataFrame:
        source_columns = (
            F.lit(source).alias("source"),
            F.col(id_column).alias("source_id"),
        )
        return df.select(
            "station_id",
            "timestamp",
            *source_columns,
            "received_at",
            *MEASURE_COLUMNS,
            *extra_columns
        )

    feed_rows = tag_source(prepared_readings(spark, data_dir), "feed", "reading_id")
    combined = feed_rows.unionByName(
        tag_source(file_rows, "file", "file_id", "line_no"), allowMissingColumns=True
    )
    is_from_feed = F.col("source") == "feed"
    precedence = ["is_fed", "received_at", "source_id", "line_no"]
    deduped = get_latest_per_group(
        combined.withColumn("is_fed", is_from_feed),
        ["timestamp", "station_id"],
        precedence,
    )

    silver_df = read_silver(
        spark,
        write_silver(
            deduped.select(*feed_rows.columns),
            silver or generate_output_path(spark, "silver"),
        ),
    )
    station_counts = silver_df.groupBy("station_id").agg(
        F.count_if(is_from_feed).alias("feed_rows"),
        F.count_if(~is_from_feed).alias("file_rows"),
    )
    station_counts.write.parquet(
        counts or generate_output_path(spark, "backfill-counts"), mode="overwrite"
    )
    return silver_df

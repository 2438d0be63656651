"""Compact the small files that weekly deliveries create in silver."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.solar import is_daylight
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import CALENDAR_DDL, MEASURE_DDL
from helioframe.sources.folders import generate_output_path
from helioframe.sources.tables import create_small_dataframe
from helioframe.sources.versioned import VersionedTable

MAX_ROWS = 1_000_000

_SCHEMA = (
    "reading_id bigint, site_id bigint, station_id bigint, received_at timestamp_ntz, "
    f"{CALENDAR_DDL}, {MEASURE_DDL}, timestamp timestamp_ntz"
)


class MonthFileStats(NamedTuple):
    """File statistics for a monthly partition: file count, total rows, and rows in the largest file."""

    files: int
    rows: int
    largest: int

    def fewest_files(self, max_rows: int) -> int:
        return math.ceil(self.rows / max_rows)

    def is_compact(self, max_rows: int) -> bool:
        max_files = 1 if self.rows <= max_rows else 2 * self.fewest_files(max_rows)
        return self.largest <= max_rows and self.files <= max_files


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    silver: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Write the feed as weekly deliveries, compact it, and summarize each month with file counts before and after."""
    table = delivery_table(spark, silver or generate_output_path(spark, "silver"))
    write_deliveries(table, prepared_readings(spark, data_dir))
    before = compact_months(table, max_rows)
    count_rows = [
        (period, before[period].files, after.files)
        for period, after in get_month_file_stats(table).items()
    ]
    file_counts = create_small_dataframe(
        spark, count_rows, "period string, files_before bigint, files_after bigint"
    )

    monthly_stats = (
        table.read()
        .groupBy(table.period().cast("string").alias("period"), "year", "month")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(_arrival_week()).alias("deliveries"),
            F.avg(F.when(is_daylight(), F.col("ghi"))).alias("avg_ghi"),
        )
    )
    return monthly_stats.join(F.broadcast(file_counts), "period").drop("period")


def delivery_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of all prepared readings, partitioned by measurement year and month."""
    return VersionedTable(spark, path, _SCHEMA, month_of="timestamp")


def write_deliveries(table: VersionedTable, prepared: DataFrame) -> None:
    """Overwrite the table with the readings, partitioned by measurement month and arrival week."""
    keyed_df = prepared.select(
        *table.columns,
        table.period().alias("period"),
        _arrival_week().alias("delivery"),
    )
    output_dir = table.new_folder()
    keyed_df.hint("rebalance", "period", "delivery").write.partitionBy(
        "period", "delivery"
    ).parquet(output_dir)
    table.commit(output_dir, dropped=table.latest().periods)


def compact_months(
    table: VersionedTable, max_rows: int = MAX_ROWS
) -> dict[str, MonthFileStats]:
    """Rewrite months with too many or oversized files, and return the pre-compaction file stats for all months.

    The new files replace the old ones in a single commit, and only if their row counts and checksums match.
    """
    stats_before = get_month_file_stats(table)
    target_file_counts = {
        period: stats.fewest_files(max_rows)
        for period, stats in stats_before.items()
        if not stats.is_compact(max_rows)
    }
    if not target_file_counts:
        return stats_before

    old_partitions = {
        period: parts
        for period, parts in table.latest().periods.items()
        if period in target_file_counts
    }
    source_df = table.scan(old_partitions)
    output_dir = table.new_folder()
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    (
        source_df.select(
            "*",
            table.period().cast("string").alias("period"),
            position_hash.alias("place"),
        )
        .join(
            F.broadcast(
                create_small_dataframe(
                    table.spark,
                    target_file_counts.items(),
                    "period string, parts bigint",
                )
            ),
            "period",
        )
        .repartition("period", F.pmod("place", "parts"))
        .drop("place", "parts")
        .write.option("maxRecordsPerFile", max_rows)
        .partitionBy("period")
        .parquet(output_dir)
    )
    compacted_df = table.spark.read.schema(table.schema).parquet(
        output_dir, recursiveFileLookup=True
    )
    if _compute_month_checksums(table, compacted_df) != _compute_month_checksums(
        table, source_df
    ):
        raise RuntimeError(
            f"The files in {output_dir} do not hold the rows they were made from; the table is unchanged."
        )
    table.commit(output_dir, dropped=old_partitions)
    return stats_before


def get_month_file_stats(table: VersionedTable) -> dict[str, MonthFileStats]:
    """Return file statistics for each monthly partition of the table."""
    if not (partitions := table.latest().periods):
        return {}
    rows_per_file = (
        table.scan(partitions)
        .groupBy(table.period().alias("period"), "_metadata.file_path")
        .count()
    )
    stats = rows_per_file.groupBy(F.col("period").cast("string")).agg(
        F.count("*"), F.sum("count"), F.max("count")
    )
    return {period: MonthFileStats(*counts) for period, *counts in stats.collect()}


def _arrival_week() -> Column:
    return F.trunc(F.col("received_at").cast("date"), "week")


def _compute_month_checksums(table: VersionedTable, df: DataFrame) -> set[tuple]:
    """Return the row count and sum of row hashes per month. ``xxhash64`` skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
        "decimal(38, 0)"
    )
    return set(df.groupBy(table.period()).agg(F.count("*"), F.sum(row_hash)).collect())

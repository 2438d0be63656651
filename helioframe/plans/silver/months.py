"""Maintain a silver table partitioned by year and month, rebuilding only the partitions with new readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.solar import is_daylight
from helioframe.operators.reuse import materialize
from helioframe.plans.inputs import prepared_readings
from helioframe.plans.silver.arrivals import received_before
from helioframe.sources.folders import generate_output_path

_PARTITION_COLUMNS = ["year", "month"]
_SALT_BUCKETS_PER_MONTH = 8


def silver_month_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    silver: str | None = None,
    cutoff: str = "2019-07-01 00:00:00"
) -> DataFrame:
    """Load readings received before ``cutoff``, apply the rest incrementally, and return a summary per month."""
    silver = silver or generate_output_path(spark, "silver")
    prepared = prepared_readings(spark, data_dir)
    reader = spark.read.schema(prepared.schema)

    load_all_months(prepared.where(received_before(cutoff)), silver)
    stats_before = materialize(
        reader.parquet(silver)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_before"))
    )

    rebuilt_months = rebuild_affected_months(prepared, silver, cutoff)
    stats_after = (
        reader.parquet(silver)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            F.avg(F.when(is_daylight(), F.col("ghi"))).alias("avg_ghi"),
        )
    )
    return (
        stats_after.join(stats_before, _PARTITION_COLUMNS, "left")
        .select(
            *_PARTITION_COLUMNS,
            "rows_before",
            "rows_after",
            _is_in_months(rebuilt_months).alias("rebuilt"),
            "avg_ghi"
        )
        .fillna({"rows_before": 0})
    )


def load_all_months(prepared: DataFrame, silver_path: str) -> None:
    """Overwrite the entire table."""
    _write_months(prepared, silver_path, overwrite_mode="static")


def rebuild_affected_months(
    prepared: DataFrame, silver_path: str, since: str
) -> list[tuple[int, int]]:
    """Overwrite each monthly partition with a reading received at or after ``since``, and return those months.

    Partitions are rebuilt from ``prepared``, the full feed, rather than from their stored rows. The rebuild is
    therefore idempotent and safe to retry after an interruption. Other partitions are left untouched.
    """
    new_readings = prepared.where(~received_before(since))
    months = sorted(
        tuple(month)
        for month in new_readings.select(*_PARTITION_COLUMNS).distinct().collect()
    )
    if months:
        _write_months(
            prepared.where(_is_in_months(months)), silver_path, overwrite_mode="dynamic"
        )
    return months


def _is_in_months(months: list[tuple[int, int]]) -> Column:
    """Match rows in ``months``. The first two predicates are redundant but enable Parquet row group pruning."""
    return (
        F.col("year").isin({year for year, _ in months})
        & F.col("month").isin({month for _, month in months})
        & (F.col("year") * 100 + F.col("month")).isin(
            [year * 100 + month for year, month in months]
        )
    )


def _write_months(prepared: DataFrame, silver_path: str, overwrite_mode: str) -> None:
    """Write monthly partitions, rebalancing first to bound task size because each task sorts its rows by month.

    Rebalancing cannot split one map task's output for a single key, and in a time-ordered feed that would be the
    task's entire input. The key is therefore salted to spread each month over several buckets.
    """
    salted = prepared.withColumn(
        "_portion", F.pmod(F.xxhash64("timestamp"), F.lit(_SALT_BUCKETS_PER_MONTH))
    )
    rebalanced = salted.hint("rebalance", *_PARTITION_COLUMNS, "_portion").drop(
        "_portion"
    )
    writer = rebalanced.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(silver_path, mode="overwrite", partitionBy=_PARTITION_COLUMNS)

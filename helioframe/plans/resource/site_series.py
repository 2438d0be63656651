"""Gap-filled hourly irradiance series per site, for use in simulation tools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.clock import (
    HOURS_PER_DAY,
    from_hour_number,
    hour_number,
    month_start,
)
from helioframe.functions.numeric import all_finite
from helioframe.operators.ranks import cumulative_histogram, quantile
from helioframe.operators.reuse import Materializer, scratch_tables
from helioframe.plans.inputs import read_current_readings
from helioframe.schema import IRRADIANCE_COLUMNS
from helioframe.sources.folders import generate_output_path

_SOURCES = ("measured", "filled", "missing")


def gold_site_irradiance(
    spark: SparkSession,
    data_dir: str,
    *,
    gold: str | None = None,
    coverage: str | None = None,
) -> DataFrame:
    """Build each site's hourly irradiance series from the median of its stations' hourly means.

    The series covers every hour of each month in which the site has readings. Gaps are imputed with the site's
    mean for that calendar month and hour of day and marked ``filled``, or marked ``missing`` if no mean exists.
    Overwrites ``gold`` with the series and ``coverage`` with hour counts by source for each site and month.
    """
    gold = gold or generate_output_path(spark, "gold")
    hour_start = F.col("hour_start")
    measured, filled, missing = _SOURCES
    imputation_window = Window.partitionBy(
        "site_id", F.month(hour_start), F.hour(hour_start)
    )
    imputed_columns = {
        name: F.coalesce(name, F.avg(name).over(imputation_window))
        for name in IRRADIANCE_COLUMNS
    }
    source = (
        F.when(F.isnotnull("stations"), measured)
        .when(F.isnotnull("ghi"), filled)
        .otherwise(missing)
    )

    with scratch_tables(spark) as materialize:
        medians = _compute_hourly_medians(
            read_current_readings(spark, data_dir).where(
                all_finite(IRRADIANCE_COLUMNS)
            ),
            materialize,
        )
        (
            _build_hourly_spine(medians)
            .join(medians, ["site_id", "hour_start"], "left")
            .withColumns(imputed_columns)
            .select(
                "site_id",
                hour_start,
                "stations",
                source.alias("source"),
                *IRRADIANCE_COLUMNS,
            )
            .fillna({"stations": 0})
            .write.parquet(gold, mode="overwrite")
        )

    series = spark.read.parquet(gold)
    by_month = series.groupBy(
        "site_id", F.year(hour_start).alias("year"), F.month(hour_start).alias("month")
    )
    hour_counts = by_month.agg(
        *(
            F.count_if(F.col("source") == label).alias(f"{label}_hours")
            for label in _SOURCES
        )
    )
    hour_counts.write.parquet(
        coverage or generate_output_path(spark, "gold-coverage"), mode="overwrite"
    )
    return series


def _compute_hourly_medians(
    readings: DataFrame, materialize: Materializer
) -> DataFrame:
    keys = ["site_id", "hour_start"]
    station_means = (
        readings.withColumn(
            "hour_start", from_hour_number(hour_number(F.col("timestamp")))
        )
        .groupBy(*keys, "station_id")
        .agg(*(F.avg(name).alias(name) for name in IRRADIANCE_COLUMNS))
        .unpivot(keys, list(IRRADIANCE_COLUMNS), "measure", "mean")
    )
    medians = (
        cumulative_histogram(station_means, [*keys, "measure"], F.col("mean"))
        .groupBy(*keys, "measure")
        .agg(F.max("total_rows").alias("stations"), quantile(0.5).alias("median"))
    )
    pivot_exprs = (
        F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
        for name in IRRADIANCE_COLUMNS
    )
    return materialize(medians.groupBy(*keys, "stations").agg(*pivot_exprs))


def _build_hourly_spine(hourly: DataFrame) -> DataFrame:
    months = hourly.select(
        "site_id", month_start(F.col("hour_start")).alias("month")
    ).distinct()
    first_hour = hour_number(F.col("month").cast("timestamp_ntz"))
    all_hours = F.explode(
        F.sequence(
            first_hour, first_hour + F.day(F.last_day("month")) * HOURS_PER_DAY - 1
        )
    )
    return months.withColumn("hour", all_hours).select(
        "site_id", from_hour_number(F.col("hour")).alias("hour_start")
    )

"""Approximate quantiles and distinct counts from mergeable sketches built in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.clock import month_start
from helioframe.functions.numeric import finite_or_null
from helioframe.plans.inputs import daylight_readings, prepared_readings
from helioframe.schema import CALENDAR_COLUMNS
from helioframe.sources.folders import generate_output_path

QUANTILE_MEASURES = ("ghi", "temperature", "relative_humidity")
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Maps each distinct-count metric to its key columns.
COVERAGE_UNITS = {
    "stations": ("station_id",),
    "station_days": ("station_id", "year", "month", "day"),
    "station_minutes": ("station_id", *CALENDAR_COLUMNS),
}

# A HyperLogLog sketch with 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_daylight_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 500
) -> DataFrame:
    """Estimate five quantiles of daylight GHI, temperature and humidity per site and calendar month.

    Each estimate is one of the group's finite values, with a relative rank error of at most ``1 / accuracy``.
    """
    summaries = []
    for name in QUANTILE_MEASURES:
        value = finite_or_null(F.col(name))
        estimates = F.percentile_approx(value, list(QUANTILES.values()), accuracy)
        quantile_columns = (
            estimates[index].alias(label) for index, label in enumerate(QUANTILES)
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(value).alias("value_count"),
                *quantile_columns,
            )
        )
    return (
        daylight_readings(spark, data_dir)
        .groupBy("site_id", "month")
        .agg(F.array(*summaries).alias("summaries"))
        .select("site_id", "month", F.inline("summaries"))
        .where(F.col("value_count") > 0)
    )


def approx_network_coverage(
    spark: SparkSession, data_dir: str, *, summaries: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stations, station-days and station-minutes per site.

    Writes one summary per site and arrival month to Parquet, then computes the estimates from those summaries.
    """
    summaries = summaries or generate_output_path(spark, "coverage")
    summarize_coverage(prepared_readings(spark, data_dir)).write.parquet(
        summaries, mode="overwrite"
    )
    return estimate_coverage(spark.read.parquet(summaries))


def summarize_coverage(readings: DataFrame) -> DataFrame:
    """Compute a row count and three bounded-size HyperLogLog sketches per site and arrival month."""
    return readings.groupBy(
        "site_id", month_start(F.col("received_at")).alias("arrival_month")
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key_columns), _REGISTER_BITS).alias(unit)
            for unit, key_columns in COVERAGE_UNITS.items()
        ),
    )


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Merge any subset of summaries into per-site estimates. Keys that appear in several months count once."""
    return summaries.groupBy("site_id").agg(
        F.sum("rows").alias("rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(unit)).alias(unit)
            for unit in COVERAGE_UNITS
        ),
    )

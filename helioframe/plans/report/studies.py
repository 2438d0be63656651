"""Studies of when GHI is highest and which measures correlate with relative humidity.

Means use daylight readings only. Correlations use all readings, including nighttime.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.solar import humidity_band, is_daylight
from helioframe.functions.statistics import pair_moments, pooled_means, sums_and_counts
from helioframe.operators.concurrency import run_concurrently
from helioframe.operators.correlation import correlate, correlate_pooled, rank_features
from helioframe.operators.summaries import (
    CONDITION_MEASURES,
    conditions_by_month,
    profile_by_month,
    summary_by_humidity_band,
)
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import GHI_FEATURES, HUMIDITY_FEATURES, COLUMN_LABELS
from helioframe.sources.folders import generate_output_path
from helioframe.sources.results import write_summary

HUMIDITY_TABLE = "relative_humidity_correlations"

_ROW_KEYS = ("month", "humidity_band", "feature")


def monthly_daylight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daylight irradiance and temperature for each calendar month."""
    return profile_by_month(prepared_readings(spark, data_dir))


def monthly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar months in descending order of mean GHI, with mean temperature, humidity and wind speed."""
    return conditions_by_month(prepared_readings(spark, data_dir))


def humidity_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daylight GHI and temperature for each of the four relative humidity bands."""
    return summary_by_humidity_band(prepared_readings(spark, data_dir))


def ghi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the correlation of GHI with temperature, humidity, zenith angle and wind speed."""
    return correlate(prepared_readings(spark, data_dir), "ghi", GHI_FEATURES)


def humidity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the correlation of relative humidity with each of the eight ``HUMIDITY_FEATURES``."""
    correlations = correlate(
        prepared_readings(spark, data_dir), "relative_humidity", HUMIDITY_FEATURES
    )
    return correlations.toDF(*(COLUMN_LABELS[name] for name in HUMIDITY_FEATURES))


def ghi_study(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Write the three GHI study tables and return them in long format."""
    prepared = prepared_readings(spark, data_dir)
    return unpivot_tables(
        write_ghi_study(prepared, results or generate_output_path(spark, "results"))
    )


def humidity_study(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Write and return the ranking of eight measures by their correlation with relative humidity."""
    prepared = prepared_readings(spark, data_dir)
    return write_humidity_study(
        prepared, results or generate_output_path(spark, "results")
    )[HUMIDITY_TABLE]


def write_ghi_study(prepared: DataFrame, results: str) -> dict[str, DataFrame]:
    """Write the GHI study tables for the given readings, read them back, and return them keyed by name.

    The readings are scanned only once, to compute ``aggregate_ghi_study_totals``.
    """
    totals = prepared.sparkSession.createDataFrame(
        aggregate_ghi_study_totals(prepared).toArrow()
    ).coalesce(1)
    daylight = totals.where("is_daylight")
    by_month = daylight.groupBy("month").agg(*pooled_means(*CONDITION_MEASURES))
    by_band = daylight.groupBy("humidity_band").agg(
        *pooled_means("ghi", "temperature"), F.sum("rows").alias("rows")
    )
    tables = {
        "research_monthly_ghi": by_month.orderBy(F.desc("avg_ghi"), "month"),
        "research_humidity_bands": by_band.orderBy("humidity_band"),
        "research_ghi_correlations": correlate_pooled(totals, "ghi", GHI_FEATURES),
    }
    write_tasks = [
        partial(write_summary, table, f"{results}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(prepared.sparkSession, write_tasks)))


def aggregate_ghi_study_totals(prepared: DataFrame) -> DataFrame:
    """Pre-aggregate readings for the GHI study by month, humidity band and daylight flag (at most 96 rows)."""
    moments = F.array(
        *(pair_moments(F.col("ghi"), F.col(name)) for name in GHI_FEATURES)
    )
    grouped = prepared.groupBy(
        "month",
        humidity_band().alias("humidity_band"),
        is_daylight().alias("is_daylight"),
    )
    return grouped.agg(
        F.count("*").alias("rows"),
        *sums_and_counts(*CONDITION_MEASURES),
        moments.alias("moments"),
    )


def write_humidity_study(prepared: DataFrame, results: str) -> dict[str, DataFrame]:
    """Write the humidity study table for the given readings, read it back, and return it keyed by name."""
    ranking = rank_features(prepared, "relative_humidity", HUMIDITY_FEATURES)
    return {HUMIDITY_TABLE: write_summary(ranking, f"{results}/{HUMIDITY_TABLE}")}


def unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union tables with different schemas into ``table_name``, ``row_key``, ``metric`` and ``value``."""
    return reduce(
        DataFrame.union, (_unpivot_table(name, table) for name, table in tables.items())
    )


def _unpivot_table(name: str, table: DataFrame) -> DataFrame:
    row_key = next(
        (F.col(key).cast("string") for key in _ROW_KEYS if key in table.columns),
        F.lit("all"),
    )
    metric_columns = [column for column in table.columns if column not in _ROW_KEYS]
    labelled = table.select(
        F.lit(name).alias("table_name"), row_key.alias("row_key"), *metric_columns
    )
    return labelled.unpivot(
        ["table_name", "row_key"], metric_columns, "metric", "value"
    )

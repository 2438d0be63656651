"""Standard summaries of prepared readings. Months are aggregated across all years, and empty groups are omitted."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.functions.solar import humidity_band, is_daylight
from helioframe.functions.statistics import means
from helioframe.operators.reuse import cached
from helioframe.sources.tables import create_small_dataframe

PROFILE_MEASURES = ("ghi", "dni", "dhi", "temperature")
CONDITION_MEASURES = ("ghi", "temperature", "relative_humidity", "wind_speed")
PREVIEW_COLUMNS = (
    "timestamp",
    "month",
    "ghi",
    "dni",
    "dhi",
    "temperature",
    "relative_humidity",
)
ANALYSIS_COLUMNS = (
    "timestamp",
    "month",
    "temperature",
    "dhi",
    "dni",
    "ghi",
    "relative_humidity",
    "solar_zenith_angle",
    "wind_speed",
)


def profile_by_month(readings: DataFrame) -> DataFrame:
    """Compute mean daylight irradiance and temperature per month, ordered from January to December."""
    return (
        readings.where(is_daylight())
        .groupBy("month")
        .agg(*means(*PROFILE_MEASURES))
        .orderBy("month")
    )


def count_and_profile(readings: DataFrame) -> tuple[int, DataFrame]:
    """Eagerly compute the total row count and the ``profile_by_month`` result in a single pass."""
    grouped = readings.groupBy("month", is_daylight().alias("is_daylight"))
    group_stats = grouped.agg(F.count("*"), *means(*PROFILE_MEASURES)).collect()
    profile = sorted(
        (month, *averages) for month, is_day, _, *averages in group_stats if is_day
    )
    schema = "month int, " + ", ".join(
        f"avg_{name} double" for name in PROFILE_MEASURES
    )
    return sum(count for _, _, count, *_ in group_stats), create_small_dataframe(
        readings.sparkSession, profile, schema
    )


def conditions_by_month(readings: DataFrame) -> DataFrame:
    """Compute mean daylight GHI and weather conditions per month, ordered by descending mean GHI."""
    monthly_means = (
        readings.where(is_daylight()).groupBy("month").agg(*means(*CONDITION_MEASURES))
    )
    return monthly_means.orderBy(F.desc("avg_ghi"), "month")


def summary_by_humidity_band(readings: DataFrame) -> DataFrame:
    """Compute mean GHI, mean temperature and row count of daylight readings per humidity band, ordered by label."""
    return (
        readings.where(is_daylight())
        .groupBy(humidity_band().alias("humidity_band"))
        .agg(*means("ghi", "temperature"), F.count("*").alias("rows"))
        .orderBy("humidity_band")
    )


def row_count(readings: DataFrame) -> DataFrame:
    """Return one row with the total count as ``rows_processed``, including nighttime readings."""
    return readings.agg(F.count("*").alias("rows_processed"))


def preview(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the earliest ``limit`` readings, each with the total row count as ``rows_processed``."""
    earliest = readings.select(*PREVIEW_COLUMNS).orderBy(*PREVIEW_COLUMNS).limit(limit)
    return earliest.withColumn("rows_processed", row_count(readings).scalar())


def select_analysis_columns(
    readings: DataFrame, *, by_month: bool = False
) -> DataFrame:
    """Select the nine columns used by the summaries and the irradiance study.

    ``by_month`` range-partitions the rows so each month occupies adjacent, evenly sized partitions. Hash
    partitioning by month would limit parallelism to twelve tasks.
    """
    selected = readings.select(*ANALYSIS_COLUMNS)
    if not by_month:
        return selected
    partition_cols = ["month", *(name for name in ANALYSIS_COLUMNS if name != "month")]
    return selected.repartitionByRange(*partition_cols).sortWithinPartitions("month")


@contextmanager
def shared_working_set(
    readings: DataFrame, *, by_month: bool = False
) -> Iterator[DataFrame]:
    """Cache the ``select_analysis_columns`` result so analyses share one source scan, and unpersist it on exit."""
    with cached(select_analysis_columns(readings, by_month=by_month)) as cached_df:
        yield cached_df

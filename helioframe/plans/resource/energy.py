"""Energy metrics derived from irradiance: hourly series, daily insolation and plant sizing statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from helioframe.functions.clock import HOURS_PER_DAY, from_hour_number, hour_number
from helioframe.functions.numeric import above
from helioframe.functions.statistics import means, zero_snapped_means
from helioframe.operators.ranks import cumulative_histogram, quantiles
from helioframe.operators.series import merge_intervals, with_bounded_window_columns
from helioframe.plans.inputs import (
    read_current_readings,
    daylight_readings,
    prepared_readings,
)
from helioframe.schema import IRRADIANCE_COLUMNS

_WATTS_PER_KILOWATT = 1000
_DISTANCE_DECIMALS = 9


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station to hourly frequency, regardless of its reporting interval. Empty hours are omitted."""
    return (
        read_current_readings(spark, data_dir)
        .groupBy("station_id", hour_number(F.col("timestamp")).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.max("ghi").alias("max_ghi"),
            *zero_snapped_means(
                *IRRADIANCE_COLUMNS, "temperature", "relative_humidity", "wind_speed"
            ),
        )
        .withColumn("hour_start", from_hour_number(F.col("hour_start")))
    )


def daily_insolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily insolation per station in kWh/m^2, with a 7-day rolling mean that excludes incomplete days."""
    lookback_days = 6

    def compute_rolling_mean(window: WindowSpec) -> dict[str, Column]:
        complete_kwh = F.when(_is_complete(), F.col("ghi_kwh"))
        return {
            "ghi_kwh_7d": F.avg(complete_kwh).over(
                window.rangeBetween(-lookback_days, 0)
            )
        }

    daily = station_days(read_current_readings(spark, data_dir)).withColumn(
        "position", F.unix_date("date")
    )
    with_mean = with_bounded_window_columns(
        daily, ["station_id"], "position", compute_rolling_mean, back=lookback_days
    )
    return with_mean.drop("position", "site_id")


def insolation_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily insolation reached on 50% (P50) and 90% (P90) of complete days, per site and month."""
    complete_days = station_days(read_current_readings(spark, data_dir)).where(
        _is_complete()
    )
    keys = ["site_id", "month"]
    return (
        cumulative_histogram(
            complete_days.withColumn("month", F.month("date")), keys, F.col("ghi_kwh")
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("station_days"),
            (F.sum(F.col("rows") * F.col("value")) / F.sum("rows")).alias("mean_kwh"),
            *quantiles({"p50_kwh": 0.5, "p90_kwh": 0.1}),
        )
    )


def low_sun_spells(
    spark: SparkSession, data_dir: str, *, dull_share: float = 0.5, min_days: int = 2
) -> DataFrame:
    """Find periods of consecutive low-sun days per site, which determine a solar plant's storage requirements.

    A low-sun day has a clear-sky index below ``dull_share``. A day without readings ends the period.
    """
    ghi = F.col("ghi")
    clearsky_ghi = F.col("clearsky_ghi")
    low_sun_days = (
        prepared_readings(spark, data_dir)
        .where(above("clearsky_ghi", 0))
        .groupBy(
            "site_id", F.unix_date(F.make_date("year", "month", "day")).alias("start")
        )
        .agg(F.sum(ghi).alias("ghi"), F.sum(clearsky_ghi).alias("clearsky_ghi"))
        .where(ghi < dull_share * clearsky_ghi)
        .withColumn("end", F.col("start"))
    )
    start = F.col("start").cast("int")
    end = F.col("end").cast("int")
    periods = merge_intervals(
        low_sun_days,
        ["site_id"],
        1,
        {"ghi": F.sum, "clearsky_ghi": F.sum},
        min_days - 1,
    )
    return periods.select(
        "site_id",
        F.date_from_unix_date(start).alias("first_date"),
        F.date_from_unix_date(end).alias("last_date"),
        (end - start + 1).alias("days"),
        (ghi / clearsky_ghi).alias("clear_sky_index"),
    )


def typical_year_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typical year per site by selecting the most representative year for each calendar month.

    ``distance`` is the Finkelstein-Schafer statistic: the mean absolute difference between a year's CDF of daily
    mean GHI and the CDF across all years. Each site-month window partition has at most 31 rows per year.
    """
    daily = (
        daylight_readings(spark, data_dir)
        .groupBy("site_id", "month", "year", "day")
        .agg(*means("ghi"))
    )
    long_term_cdf = F.cume_dist().over(
        Window.partitionBy("site_id", "month").orderBy("avg_ghi")
    )
    yearly_cdf = F.cume_dist().over(
        Window.partitionBy("site_id", "month", "year").orderBy("avg_ghi")
    )
    candidate_years = (
        daily.withColumn("gap", F.abs(long_term_cdf - yearly_cdf))
        .groupBy("site_id", "month", "year")
        .agg(F.count("*").cast("int").alias("days"), F.avg("gap").alias("distance"))
    )
    sort_key = F.struct(F.round("distance", _DISTANCE_DECIMALS), "year")
    return (
        candidate_years.groupBy("site_id", "month")
        .agg(
            F.min_by(F.struct("year", "days", "distance"), sort_key).alias("typical"),
            F.count("*").cast("int").alias("candidate_years"),
        )
        .select("site_id", "month", "typical.*", "candidate_years")
    )


def station_days(readings: DataFrame) -> DataFrame:
    """Compute daily insolation per station by summing hourly means, so reporting frequency does not bias it."""
    hourly = readings.groupBy(
        "station_id", hour_number(F.col("timestamp")).alias("hour_number")
    ).agg(F.min("site_id").alias("site_id"), *means(*IRRADIANCE_COLUMNS))
    return hourly.groupBy(
        "station_id", from_hour_number(F.col("hour_number")).cast("date").alias("date")
    ).agg(
        F.min("site_id").alias("site_id"),
        F.count("*").cast("int").alias("hours_covered"),
        *(
            (F.sum(f"avg_{name}") / _WATTS_PER_KILOWATT).alias(f"{name}_kwh")
            for name in IRRADIANCE_COLUMNS
        ),
    )


def _is_complete() -> Column:
    return F.col("hours_covered") == HOURS_PER_DAY

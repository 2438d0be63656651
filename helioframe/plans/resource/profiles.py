"""Monthly profiles per site, broken down by climate zone, year, hour, humidity band and sky condition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.numeric import at_least
from helioframe.functions.solar import (
    HUMIDITY_EDGES,
    band_index,
    band_labels,
    humidity_band,
    is_daylight,
)
from helioframe.functions.statistics import (
    means,
    pooled_means,
    zero_snapped_means,
    sums_and_counts,
)
from helioframe.operators.summaries import CONDITION_MEASURES, PROFILE_MEASURES
from helioframe.plans.inputs import daylight_readings, prepared_readings
from helioframe.sources.tables import read_table

# Sky conditions and the clear-sky index thresholds that separate them.
SKY_STATES = ("overcast", "mixed", "clear")
SKY_STATE_THRESHOLDS = (0.4, 0.8)

_ROLLUP_LEVELS = ["month", "year", "site", "zone", "all"]


def daylight_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide daylight profile with subtotals by climate zone, site, year and month.

    Readings are pre-aggregated once per site, year and month. The climate zone join and the rollup both run
    on those partial aggregates.
    """
    monthly = (
        daylight_readings(spark, data_dir)
        .groupBy("site_id", "year", "month")
        .agg(F.count("*").alias("rows"), *sums_and_counts(*PROFILE_MEASURES))
    )
    zones = read_table(spark, data_dir, "solar_sites").select("site_id", "climate_zone")
    normalized_zone = F.coalesce(
        F.nullif(F.lower(F.trim("climate_zone")), F.lit("")), F.lit("unknown")
    )

    keys = ["climate_zone", "site_id", "year", "month"]
    level = F.get(F.lit(_ROLLUP_LEVELS), F.bit_count(F.grouping_id()))
    totals = (
        monthly.join(zones, "site_id", "left")
        .withColumn("climate_zone", normalized_zone)
        .rollup(*keys)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("rows"),
            *pooled_means(*PROFILE_MEASURES),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def site_monthly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's months by mean daylight GHI and include their mean weather conditions."""
    rank_window = Window.partitionBy("site_id").orderBy(F.desc("avg_ghi"), "month")
    return (
        daylight_readings(spark, data_dir)
        .groupBy("site_id", "month")
        .agg(F.count("*").alias("rows"), *means(*CONDITION_MEASURES))
        .withColumn("ghi_rank", F.row_number().over(rank_window))
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean irradiance, temperature and humidity by site, month and hour, including nighttime."""
    return (
        prepared_readings(spark, data_dir)
        .groupBy("site_id", "month", "hour")
        .agg(
            F.count("*").alias("rows"),
            (F.count_if(is_daylight()) / F.count("*")).alias("daylight_share"),
            *zero_snapped_means(*PROFILE_MEASURES, "relative_humidity"),
        )
    )


def humidity_band_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daylight row counts and mean GHI by humidity band for each site and month.

    Low humidity and high GHI both occur in summer. Grouping by month shows whether they are still correlated
    after controlling for seasonality.
    """
    ghi_by_band = {
        label.replace("<", "lt")
        .replace(">=", "ge")
        .replace("-", "_"): F.when(F.col("band") == label, F.col("ghi"))
        for label in band_labels(HUMIDITY_EDGES)
    }
    return (
        daylight_readings(spark, data_dir)
        .withColumn("band", humidity_band())
        .groupBy("site_id", "month")
        .agg(
            *(F.count(ghi).alias(f"rows_{band}") for band, ghi in ghi_by_band.items()),
            *(F.avg(ghi).alias(f"avg_ghi_{band}") for band, ghi in ghi_by_band.items()),
        )
    )


def clear_sky_summary(
    spark: SparkSession, data_dir: str, *, min_clearsky_ghi: float = 50
) -> DataFrame:
    """Compute the clear-sky index, diffuse fraction and row counts by sky condition for each site and month.

    Readings with a clear-sky GHI below ``min_clearsky_ghi`` (near dawn and dusk) are excluded because their
    ratios are unstable.
    """
    return (
        prepared_readings(spark, data_dir)
        .where(at_least("clearsky_ghi", min_clearsky_ghi))
        .withColumn(
            "sky", band_index(F.try_divide("ghi", "clearsky_ghi"), SKY_STATE_THRESHOLDS)
        )
        .groupBy("site_id", "month")
        .agg(
            *(
                F.count_if(F.col("sky") == index).alias(f"{name}_rows")
                for index, name in enumerate(SKY_STATES)
            ),
            F.try_divide(F.sum("ghi"), F.sum("clearsky_ghi")).alias("clear_sky_index"),
            F.try_divide(F.sum("dhi"), F.sum("ghi")).alias("diffuse_fraction"),
        )
    )


def year_over_year_ghi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly mean daylight GHI with that month's previous-year and long-term means."""
    site_month_window = Window.partitionBy("site_id", "month")
    previous_year_window = site_month_window.orderBy("year").rangeBetween(-1, -1)
    long_term_mean = F.sum("sum_ghi").over(site_month_window) / F.sum("rows").over(
        site_month_window
    )
    return (
        daylight_readings(spark, data_dir)
        .groupBy("site_id", "year", "month")
        .agg(F.count("*").alias("rows"), F.sum("ghi").alias("sum_ghi"))
        .withColumn("avg_ghi", F.col("sum_ghi") / F.col("rows"))
        .withColumn("previous_avg_ghi", F.max("avg_ghi").over(previous_year_window))
        .withColumn("ratio_to_previous", F.try_divide("avg_ghi", "previous_avg_ghi"))
        .withColumn("ratio_to_normal", F.try_divide("avg_ghi", long_term_mean))
        .drop("sum_ghi")
    )

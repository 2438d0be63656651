"""Per-site, seasonal, rank, anomaly and lagged correlations with relative humidity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.clock import hour_number
from helioframe.functions.solar import is_daylight
from helioframe.functions.statistics import pearson, stable_means
from helioframe.operators.correlation import (
    correlate_anomalies,
    correlate_by,
    correlate_ranks,
)
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import HUMIDITY_FEATURES

_HUMIDITY = "relative_humidity"

# Round coefficients before ranking so that floating-point summation order cannot change a rank.
_RANKING_DECIMALS = 9


def site_humidity_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight features within each site by their absolute correlation with humidity."""
    abs_correlation = F.round(F.abs("correlation"), _RANKING_DECIMALS)
    rank_window = Window.partitionBy("site_id").orderBy(
        abs_correlation.desc_nulls_last(), "feature"
    )
    correlations = correlate_by(
        prepared_readings(spark, data_dir), ["site_id"], _HUMIDITY, HUMIDITY_FEATURES
    )
    return correlations.withColumn("strength_rank", F.row_number().over(rank_window))


def seasonal_humidity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate humidity with each feature per calendar month, separately for day and night."""
    readings = prepared_readings(spark, data_dir).withColumn(
        "is_daylight", is_daylight()
    )
    return correlate_by(
        readings, ["month", "is_daylight"], _HUMIDITY, HUMIDITY_FEATURES
    )


def humidity_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with humidity, robust to outliers and monotonic nonlinearity."""
    return correlate_ranks(
        prepared_readings(spark, data_dir), _HUMIDITY, HUMIDITY_FEATURES
    )


def humidity_anomaly_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate humidity with each feature, controlling for site, month and hour."""
    group_keys = ["site_id", "month", "hour"]
    return correlate_anomalies(
        prepared_readings(spark, data_dir), group_keys, _HUMIDITY, HUMIDITY_FEATURES
    )


def lagged_humidity_ghi_correlation(
    spark: SparkSession, data_dir: str, *, max_lag_hours: int = 24
) -> DataFrame:
    """Correlate hourly humidity with the same station's GHI ``lag_hours`` later, for every lag.

    Hourly means are grouped by station and by time buckets as wide as the lag range. Each row is replicated to at
    most two buckets instead of once per lag, so a group holds fewer than twice as many rows as there are lags.
    The feed is scanned once.
    """
    hourly_means = (
        prepared_readings(spark, data_dir)
        .groupBy("station_id", hour_number(F.col("timestamp")).alias("hour"))
        .agg(*stable_means(_HUMIDITY, "ghi"))
    )
    hour = F.col("hour")
    bucket_size = 2 * max_lag_hours + 1
    min_bucket, row_bucket, max_bucket = (
        F.floor((hour + lag) / bucket_size)
        for lag in (-max_lag_hours, 0, max_lag_hours)
    )
    humidity = F.col("avg_relative_humidity")
    ghi = F.col("other.avg_ghi")

    buckets = (
        hourly_means.withColumn(
            "stretch", F.explode(F.sequence(min_bucket, max_bucket))
        )
        .groupBy("station_id", "stretch")
        .agg(F.collect_list(F.struct(hour, humidity, "avg_ghi")).alias("nearby"))
    )
    lag_correlations = (
        buckets.select("stretch", "nearby", F.inline("nearby"))
        .where((F.col("stretch") == row_bucket) & humidity.isNotNull())
        .withColumn("other", F.explode("nearby"))
        .withColumn("lag_hours", (F.col("other.hour") - hour).cast("int"))
        .where(F.abs("lag_hours") <= max_lag_hours)
        .groupBy("lag_hours")
        .agg(F.count("*").alias("pairs"), pearson(humidity, ghi).alias("correlation"))
    )
    lags = spark.range(-max_lag_hours, max_lag_hours + 1).select(
        F.col("id").cast("int").alias("lag_hours")
    )
    return lags.join(lag_correlations, "lag_hours", "left").fillna({"pairs": 0})

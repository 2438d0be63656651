"""GHI extremes: top readings, weather conditions at peak GHI, and ramp events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from helioframe.functions.clock import to_minute_number
from helioframe.functions.statistics import pooled_means, sums_and_counts
from helioframe.operators.joins import join_lookup
from helioframe.operators.ranks import cumulative_histogram, top_per_group
from helioframe.operators.reuse import materialize
from helioframe.operators.series import with_bounded_window_columns
from helioframe.operators.versions import deduplicate_messages
from helioframe.plans.inputs import read_current_readings, daylight_readings
from helioframe.schema import GHI_FEATURES


def top_ghi_readings(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` GHI readings per site and year, with their weather conditions.

    Only readings with one of the ``count`` highest distinct values can qualify. Filtering on that lower bound
    first limits the deduplication shuffle to a few candidate rows.
    """
    keys = ["site_id", "year"]
    daylight = daylight_readings(spark, data_dir)
    top_values = top_per_group(
        daylight.select(*keys, "ghi").distinct(), keys, [F.desc("ghi")], count, "place"
    )
    lower_bounds = materialize(
        top_values.groupBy(*keys).agg(F.min("ghi").alias("floor"))
    )
    candidates = deduplicate_messages(
        join_lookup(daylight, lower_bounds, keys).where(F.col("ghi") >= F.col("floor"))
    )

    sort_order = [F.desc("ghi"), F.asc("timestamp"), F.asc("reading_id")]
    return top_per_group(candidates, keys, sort_order, count, "ghi_rank").select(
        *keys, "ghi_rank", "reading_id", "station_id", "timestamp", "ghi", *GHI_FEATURES
    )


def peak_ghi_conditions(
    spark: SparkSession, data_dir: str, *, percentile: int = 95
) -> DataFrame:
    """Compare mean weather conditions between peak and non-peak daylight readings for each site.

    The threshold is the lowest GHI that ``percentile`` percent of the site's readings do not exceed. Readings
    at or above it are peaks. Measures are pre-aggregated per distinct GHI value, so one scan gives both the
    exact threshold and the means of both groups.
    """
    measures = ("ghi", *GHI_FEATURES)
    histogram = cumulative_histogram(
        daylight_readings(spark, data_dir),
        ["site_id"],
        F.col("ghi"),
        *sums_and_counts(*measures)
    )
    is_peak = 100 * F.col("running_rows") >= percentile * F.col("total_rows")
    group_stats = histogram.groupBy("site_id", is_peak.alias("is_peak")).agg(
        F.min("value").alias("threshold_ghi"),
        F.sum("rows").alias("rows"),
        *pooled_means(*measures)
    )
    return group_stats.withColumn(
        "threshold_ghi", F.max("threshold_ghi").over(Window.partitionBy("site_id"))
    )


def ghi_ramp_events(
    spark: SparkSession,
    data_dir: str,
    *,
    min_change: float = 200,
    max_minutes: int = 60
) -> DataFrame:
    """Detect GHI increases or decreases of at least ``min_change`` between a station's consecutive readings."""

    def compute_deltas(window: WindowSpec) -> dict[str, Column]:
        return {
            "minutes": (F.col("position") - F.lag("position").over(window)).cast("int"),
            "ghi_change": F.col("ghi") - F.lag("ghi").over(window),
        }

    series = read_current_readings(spark, data_dir).select(
        "station_id",
        "timestamp",
        "ghi",
        to_minute_number(F.col("timestamp")).alias("position"),
    )
    return (
        with_bounded_window_columns(
            series, ["station_id"], "position", compute_deltas, back=max_minutes
        )
        .where((F.col("minutes") <= max_minutes) & (F.abs("ghi_change") >= min_change))
        .withColumn("change_per_minute", F.col("ghi_change") / F.col("minutes"))
        .drop("position")
    )

"""Data quality checks for implausible values that pass cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite, any_of, finite_or_null
from helioframe.functions.solar import (
    PLAUSIBLE_RANGES,
    component_ghi,
    components_are_comparable,
)
from helioframe.operators.joins import join_lookup
from helioframe.operators.ranks import cumulative_histogram, quantile
from helioframe.operators.reuse import materialize
from helioframe.operators.versions import deduplicate_messages
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import MEASURE_COLUMNS

# Maximum relative difference between measured GHI and the sum of its components.
CLOSURE_TOLERANCE = 0.08

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
MAD_TO_STDDEV = 1.4826


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per site and measure to detect missing sensors and extreme values."""
    value, finite = F.col("value"), F.col("finite")
    is_constant = (F.count(finite) > 1) & (F.min(finite) == F.max(finite))
    return (
        prepared_readings(spark, data_dir)
        .select(
            "site_id", F.posexplode(F.array(*MEASURE_COLUMNS)).alias("measure", "value")
        )
        .withColumn("finite", finite_or_null(value))
        .groupBy("site_id", "measure")
        .agg(
            (F.count("*") - F.count(value)).alias("null_rows"),
            (F.count(value) - F.count(finite)).alias("nonfinite_rows"),
            F.count(finite).alias("finite_rows"),
            F.count_distinct(finite).alias("distinct_values"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.avg(finite).alias("mean_value"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_samp(finite))
            .alias("stddev_value"),
        )
        .withColumn("measure", F.get(F.lit(list(MEASURE_COLUMNS)), "measure"))
    )


def plausibility_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message and violated physical plausibility rule."""
    rules = plausibility_rules()
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    flagged = deduplicate_messages(
        prepared_readings(spark, data_dir).where(any_of(rules.values()))
    )
    return flagged.select(
        "reading_id", F.explode(violations).alias("rule"), "station_id", "timestamp"
    )


def plausibility_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Boundary values and nulls pass."""
    range_rules = {
        name: ~F.col(name).between(low, high)
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }
    expected = component_ghi()
    return range_rules | {
        "dew_point": F.col("dew_point") > F.col("temperature"),
        "closure": components_are_comparable()
        & (F.abs(F.col("ghi") - expected) > CLOSURE_TOLERANCE * expected),
    }


def temperature_outliers(
    spark: SparkSession, data_dir: str, *, min_score: float = 3.5
) -> DataFrame:
    """Detect temperature outliers per site and calendar month using the modified z-score.

    The score is scaled by the median absolute deviation (MAD), which is robust to outliers. The median and
    the MAD are both exact and are derived from the same temperature histogram.
    """
    keys = ["site_id", "month"]
    temperature = F.col("temperature")
    median = F.col("median_temperature")
    mad = F.col("mad")
    readings = prepared_readings(spark, data_dir).where(all_finite(["temperature"]))

    histogram = cumulative_histogram(deduplicate_messages(readings), keys, temperature)
    medians = materialize(
        histogram.groupBy(*keys).agg(quantile(0.5).alias("median_temperature"))
    )
    deviations = cumulative_histogram(
        join_lookup(histogram.select(*keys, "value", "rows"), medians, keys),
        [*keys, "median_temperature"],
        F.abs(F.col("value") - median),
        weight=F.col("rows"),
    )
    robust_stats = materialize(
        deviations.groupBy(*keys, median).agg(quantile(0.5).alias("mad")).where(mad > 0)
    )

    score = (temperature - median) / (MAD_TO_STDDEV * mad)
    outliers = deduplicate_messages(
        join_lookup(readings, robust_stats, keys).where(F.abs(score) > min_score)
    )
    return outliers.select(
        "reading_id",
        "site_id",
        "timestamp",
        temperature,
        median,
        mad,
        score.alias("score"),
    )

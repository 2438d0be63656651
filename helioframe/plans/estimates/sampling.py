"""Hash-based sampling and bootstrapping, deterministic regardless of row order or task retries."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.numeric import deterministic_uniform
from helioframe.functions.solar import band_index, humidity_band
from helioframe.operators.ranks import top_per_group
from helioframe.operators.reuse import materialize
from helioframe.plans.inputs import daylight_readings

# CDF of a Poisson distribution with mean 1. The truncated tail has a probability below 1e-13.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(16))
)


def stratified_daylight_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` daylight readings per calendar month and humidity band.

    ``weight`` is the number of readings that each sampled row represents, so weighted sample means
    estimate the population means.
    """
    strata = ["month", "humidity_band"]
    columns = ["reading_id", *strata, "ghi", "temperature", "relative_humidity"]
    readings = daylight_readings(spark, data_dir).withColumn(
        "humidity_band", humidity_band()
    )
    population = readings.select(*columns).distinct()

    hash_order = [F.xxhash64("reading_id", F.lit(seed)), F.col("reading_id")]
    sample = top_per_group(population, strata, hash_order, per_stratum, "draw")
    weight = F.greatest(F.count("*") / per_stratum, F.lit(1.0))
    return sample.join(
        population.groupBy(*strata).agg(weight.alias("weight")), strata
    ).select(*columns, "weight")


def monthly_ghi_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0
) -> DataFrame:
    """Compute bootstrap confidence intervals for monthly mean daylight GHI.

    Readings from the same site and day are correlated, so each site-day is resampled as a block. The Poisson
    bootstrap draws each block's weight in a resample independently, so blocks need no coordination.
    """
    block_keys = ["site_id", "year", "month", "day"]
    blocks = materialize(
        daylight_readings(spark, data_dir)
        .groupBy(*block_keys)
        .agg(F.sum("ghi").alias("ghi"), F.count("*").alias("rows"))
    )
    monthly_stats = blocks.groupBy("month").agg(
        F.count("*").alias("blocks"), (F.sum("ghi") / F.sum("rows")).alias("avg_ghi")
    )

    # The blocks are small but explode to one row per resample, so repartition them across all cores first.
    weight = F.col("times")
    resampled_means = (
        blocks.repartition(spark.sparkContext.defaultParallelism, *block_keys)
        .select(
            "month", "ghi", "rows", F.xxhash64(*block_keys, F.lit(seed)).alias("block")
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("chance", deterministic_uniform("block", "resample"))
        .withColumn("times", band_index(F.col("chance"), _POISSON_CDF))
        .where(F.col("chance") >= _POISSON_CDF[0])
        .groupBy("month", "resample")
        .agg(
            (F.sum(weight * F.col("ghi")) / F.sum(weight * F.col("rows"))).alias("mean")
        )
    )
    tail = (1 - confidence) / 2
    intervals = resampled_means.groupBy("month").agg(
        F.percentile("mean", [tail, 1 - tail]).alias("interval")
    )

    interval = F.when(F.col("blocks") > 1, F.col("interval"))
    return monthly_stats.join(intervals, "month", "left").select(
        *monthly_stats.columns,
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high")
    )

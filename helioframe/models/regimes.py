"""Weather regime clustering: a data-driven alternative to the manually defined humidity bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite
from helioframe.functions.statistics import means
from helioframe.operators.clustering import k_means, nearest_centre
from helioframe.operators.regression import compute_scaling_stats
from helioframe.operators.reuse import materialize
from helioframe.operators.summaries import CONDITION_MEASURES
from helioframe.operators.versions import deduplicate_messages
from helioframe.plans.inputs import daylight_readings
from helioframe.sources.folders import generate_output_path
from helioframe.sources.results import write_summary


def weather_regime_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    num_regimes: int = 6,
    results: str | None = None,
) -> DataFrame:
    """Cluster daylight readings by GHI, temperature, humidity and wind. Regime 1 has the lowest mean GHI.

    The four measures are standardized to give them equal weight, and readings missing any of them are dropped.
    Each regime's row count and means are written to ``results`` as ``weather_regimes``.
    """
    complete_readings = daylight_readings(spark, data_dir).where(
        all_finite(CONDITION_MEASURES)
    )
    readings = materialize(
        deduplicate_messages(complete_readings).select(
            "reading_id", *CONDITION_MEASURES
        )
    )
    scaling = compute_scaling_stats(readings, CONDITION_MEASURES)

    regime = F.lit(None).cast("int")
    if scaling.rows:
        clustering = k_means(
            readings.select(*scaling.scaled()).toDF(*CONDITION_MEASURES), num_regimes
        )
        cluster_id = nearest_centre(scaling.scaled(), clustering.centres)
        # Rank by unscaled GHI, because one extreme outlier can make the other clusters' scaled means equal.
        cluster_means = (
            readings.groupBy(cluster_id.alias("centre"))
            .agg(F.avg("ghi").alias("ghi"))
            .collect()
        )
        ranked_cluster_ids = [
            centre
            for _, centre in sorted((row.ghi, row.centre) for row in cluster_means)
        ]
        regime = F.array_position(F.lit(ranked_cluster_ids), cluster_id).cast("int")

    labelled = readings.withColumn("regime", regime)
    summary = labelled.groupBy("regime").agg(
        F.count("*").alias("rows"), *means(*CONDITION_MEASURES)
    )
    write_summary(
        summary.orderBy("regime"),
        f"{results or generate_output_path(spark, 'results')}/weather_regimes",
    )
    return labelled

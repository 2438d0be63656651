"""Correlations between one target column and several features.

Nulls are dropped pairwise, so a null in one feature does not affect the other features.
Features are reported by their display labels, such as ``Wind_Speed``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite, finite_or_null
from helioframe.functions.statistics import (
    correlation_from_covariance,
    pearson,
    stddev_or_null,
)
from helioframe.operators.joins import join_lookup
from helioframe.operators.ranks import cumulative_histogram, mean_rank
from helioframe.operators.reuse import materialize
from helioframe.schema import COLUMN_LABELS


def correlate(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Return one row with a Pearson coefficient ``corr_<target>_<feature>`` per feature, in a single scan."""
    return df.agg(
        *(
            pearson(F.col(target), F.col(name)).alias(f"corr_{target}_{name}")
            for name in features
        )
    )


def correlate_pooled(
    group_stats: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Compute the result of ``correlate`` from the pre-aggregated moments of a small number of groups.

    The ``moments`` array column holds each feature's ``pair_moments``. The total covariance is the weighted mean
    of the within-group covariances plus the covariance of the group means.
    """
    pair_count = F.col("pairs")
    feature_window = Window.partitionBy("pos")
    moments = (
        group_stats.select(F.posexplode("moments"))
        .select("pos", "col.*")
        .where(pair_count > 0)
    )
    weighted = moments.withColumn(
        "share", pair_count / F.sum(pair_count).over(feature_window)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("share") * value)

    def covariance(left: str, right: str) -> Column:
        return weighted_mean(F.col(left + right) + F.col(left) * F.col(right))

    def stddev(axis: str) -> Column:
        return F.when(
            F.min(f"min_{axis}") < F.max(f"max_{axis}"),
            finite_or_null(F.sqrt(covariance(axis, axis))),
        )

    centred = weighted.withColumns(
        {
            axis: F.col(axis) - weighted_mean(F.col(axis)).over(feature_window)
            for axis in ("x", "y")
        }
    )
    long_df = centred.groupBy("pos").agg(
        correlation_from_covariance(
            covariance("x", "y"), stddev("x"), stddev("y")
        ).alias("value")
    )
    pivot_columns = {
        f"corr_{target}_{name}": F.when(F.col("pos") == index, F.col("value"))
        for index, name in enumerate(features)
    }
    return long_df.agg(
        *(F.max(value).alias(name) for name, value in pivot_columns.items())
    )


def rank_features(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Return one row per feature, sorted by descending absolute ``correlation_with_<target>``, nulls last."""
    correlation_col = f"correlation_with_{target}"
    labels = _labels(features)
    long_df = (
        correlate(df, target, features)
        .toDF(*labels)
        .unpivot([], labels, "feature", correlation_col)
    )
    return order_by_strength(long_df, correlation_col)


def order_by_strength(correlations: DataFrame, correlation_col: str) -> DataFrame:
    """Add ``abs_correlation`` and sort by it in descending order."""
    with_abs_correlation = correlations.withColumn(
        "abs_correlation", F.abs(correlation_col)
    )
    return with_abs_correlation.orderBy(F.desc_nulls_last("abs_correlation"), "feature")


def correlate_by(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Compute the ``pairs`` count and Pearson ``correlation`` per group and feature. Supports streaming input."""
    x, y = F.col("x"), F.col("y")
    return (
        _unpivot_pairs(df, keys, target, features)
        .groupBy(*keys, "feature")
        .agg(F.regr_count(x, y).alias("pairs"), pearson(x, y).alias("correlation"))
        .withColumn("feature", _label(features))
    )


def correlate_anomalies(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's ``correlation`` with the target after subtracting the group means from both.

    Anomalies sum to zero within a group, so pooling the within-group covariances gives the coefficient without
    joining the means back to the rows. Non-finite values are ignored.
    """
    x = F.col("x")
    y = F.col("y")
    pair_count = F.col("pairs")
    group_stats = (
        _finite_pairs(df, keys, target, features)
        .groupBy(*keys, "feature")
        .agg(
            F.count("*").alias("pairs"),
            F.covar_pop(x, y).alias("covariance"),
            stddev_or_null(x).alias("spread_x"),
            stddev_or_null(y).alias("spread_y"),
        )
    )
    norm_x, norm_y = (
        F.sqrt(F.sum(pair_count * F.col(name) ** 2))
        for name in ("spread_x", "spread_y")
    )
    pooled = group_stats.groupBy("feature").agg(
        F.sum(pair_count).alias("pairs"),
        correlation_from_covariance(
            F.sum(pair_count * F.col("covariance")), norm_x, norm_y
        ).alias("correlation"),
    )
    return _fill_missing_features(pooled, features)


def correlate_ranks(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Spearman coefficient over finite pairs, using the mean rank for ties.

    Ranks are computed once per distinct value, so the input rows are never sorted. Target ranks are joined in
    and summed per feature value, which avoids a second join for the feature ranks.
    """
    pairs = _finite_pairs(df, [], target, features)
    centred_rank = mean_rank() - (F.col("total_rows") + 1) / 2
    target_histogram = cumulative_histogram(pairs, ["feature"], F.col("x"))
    target_ranks = materialize(
        target_histogram.select(
            "feature", F.col("value").alias("x"), centred_rank.alias("rank")
        )
    )

    rank = F.col("rank")
    feature_histogram = cumulative_histogram(
        join_lookup(pairs, target_ranks, ["feature", "x"]),
        ["feature"],
        F.col("y"),
        F.sum(rank).alias("target_ranks"),
        F.sum(rank * rank).alias("target_squares"),
    )
    spearman = correlation_from_covariance(
        F.sum(centred_rank * F.col("target_ranks")),
        F.sqrt(F.sum("target_squares")),
        F.sqrt(F.sum(F.col("rows") * centred_rank * centred_rank)),
    )
    per_feature = feature_histogram.groupBy("feature").agg(
        F.sum("rows").alias("pairs"), spearman.alias("spearman")
    )
    return _fill_missing_features(per_feature, features)


def _unpivot_pairs(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature: the feature index, the target as ``x`` and the feature as ``y``."""
    return df.select(
        *keys,
        F.col(target).alias("x"),
        F.posexplode(F.array(*features)).alias("feature", "y"),
    )


def _finite_pairs(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    return _unpivot_pairs(df, keys, target, features).where(all_finite(["x", "y"]))


def _fill_missing_features(results: DataFrame, features: Sequence[str]) -> DataFrame:
    indexes = results.sparkSession.range(len(features), numPartitions=1).toDF("feature")
    return (
        indexes.join(results, "feature", "left")
        .fillna({"pairs": 0})
        .withColumn("feature", _label(features))
    )


def _labels(features: Sequence[str]) -> list[str]:
    return [COLUMN_LABELS.get(name, name) for name in features]


def _label(features: Sequence[str]) -> Column:
    return F.get(F.lit(_labels(features)), F.col("feature").cast("int"))

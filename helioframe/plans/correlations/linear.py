"""Linear regression models that estimate each feature's effect while controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite
from helioframe.functions.solar import component_ghi, components_are_comparable
from helioframe.operators.regression import (
    COLLINEARITY_LIMIT,
    fit_huber_slope_by_group,
    fit_ols_by_group,
    compute_correlation_matrix,
    compute_scaling_stats,
)
from helioframe.plans.inputs import daylight_readings, prepared_readings
from helioframe.schema import GHI_FEATURES, HUMIDITY_FEATURES, COLUMN_LABELS
from helioframe.sources.tables import create_small_dataframe

_TERM_SCHEMA = "term string, coefficient double, standardized double, rows bigint, r_squared double"


def humidity_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress humidity on all eight features by ordinary least squares and return one row per term.

    ``standardized`` is the coefficient in standard deviations, which makes features with different units
    comparable. The estimates are null if the fit is not unique or humidity is constant.
    """
    columns = (*HUMIDITY_FEATURES, "relative_humidity")
    terms = ["intercept", *(COLUMN_LABELS[name] for name in HUMIDITY_FEATURES)]
    readings = prepared_readings(spark, data_dir).where(all_finite(columns))
    scaling = compute_scaling_stats(readings, columns)
    correlations = compute_correlation_matrix(readings, scaling)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]

    if (
        not scaling.deviations.all()
        or np.linalg.eigvalsh(feature_corr)[0] <= COLLINEARITY_LIMIT
    ):
        return create_small_dataframe(
            spark,
            [(term, None, None, scaling.rows, None) for term in terms],
            _TERM_SCHEMA,
        )

    standardized = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized * scaling.deviations[-1] / scaling.deviations[:-1]
    intercept = scaling.means[-1] - slopes @ scaling.means[:-1]
    r_squared = standardized @ target_corr
    estimates = zip(terms, [intercept, *slopes], [None, *standardized])
    return create_small_dataframe(
        spark,
        [(*estimate, scaling.rows, r_squared) for estimate in estimates],
        _TERM_SCHEMA,
    )


def site_ghi_models(
    spark: SparkSession, data_dir: str, *, min_rows: int = 30
) -> DataFrame:
    """Fit a linear model of daylight GHI on the four ``GHI_FEATURES`` for each site."""
    readings = daylight_readings(spark, data_dir).where(
        all_finite(["ghi", *GHI_FEATURES])
    )
    return fit_ols_by_group(readings, ["site_id"], "ghi", GHI_FEATURES).where(
        F.col("rows") >= min_rows
    )


def robust_station_gain(
    spark: SparkSession,
    data_dir: str,
    *,
    huber_threshold: float = 10,
    min_rows: int = 10
) -> DataFrame:
    """Estimate each GHI sensor's calibration factor against its station's direct and diffuse components.

    ``gain`` uses Huber loss, which caps a residual's influence at ``huber_threshold`` W/m^2 and makes the fit
    robust to outliers. ``plain_gain`` is the least-squares factor, for comparison.
    """
    ghi, expected = F.col("ghi"), F.col("expected")
    readings = (
        daylight_readings(spark, data_dir)
        .where(components_are_comparable())
        .select("station_id", ghi, component_ghi().alias("expected"))
        .where(all_finite(["ghi", "expected"]))
    )
    ols_gains = readings.groupBy("station_id").agg(
        F.count("*").alias("rows"),
        (F.sum(ghi * expected) / F.sum(expected * expected)).alias("plain_gain"),
    )
    huber_gains = fit_huber_slope_by_group(
        readings, ["station_id"], expected, ghi, huber_threshold
    )
    return (
        ols_gains.where(F.col("rows") >= min_rows)
        .join(huber_gains, "station_id")
        .select("station_id", "rows", F.col("slope").alias("gain"), "plain_gain")
    )

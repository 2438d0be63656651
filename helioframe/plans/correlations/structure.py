"""Correlation matrix and principal component analysis (PCA) of the measures."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from helioframe.functions.numeric import all_finite
from helioframe.operators.pairwise import correlate_all
from helioframe.operators.regression import (
    compute_correlation_matrix,
    compute_scaling_stats,
)
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import HUMIDITY_FEATURES, COLUMN_LABELS, MEASURE_COLUMNS
from helioframe.sources.tables import create_small_dataframe

_COMPONENT_SCHEMA = "component int, feature string, loading double, eigenvalue double, explained_share double"


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of the 13 measures, using pairwise-complete readings."""
    return correlate_all(prepared_readings(spark, data_dir), sorted(MEASURE_COLUMNS))


def weather_principal_components(
    spark: SparkSession, data_dir: str, *, components: int = 3
) -> DataFrame:
    """Compute the principal components of humidity and the eight ``HUMIDITY_FEATURES``.

    Components are the leading eigenvectors of the correlation matrix of the complete readings, each signed so
    that its largest-magnitude loading is positive. Constant features are excluded.
    """
    features = ("relative_humidity", *HUMIDITY_FEATURES)
    readings = prepared_readings(spark, data_dir).where(all_finite(features))
    scaling = compute_scaling_stats(readings, features)
    varying = np.flatnonzero(scaling.deviations)
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_correlation_matrix(readings, scaling)[np.ix_(varying, varying)]
    )

    rows = []
    for component, index in enumerate(np.argsort(-eigenvalues)[:components], start=1):
        eigenvalue = eigenvalues[index]
        loadings = eigenvectors[:, index]
        sign = np.sign(loadings[np.abs(loadings).argmax()])
        for feature, loading in zip(varying, sign * loadings):
            rows.append(
                (
                    component,
                    COLUMN_LABELS[features[feature]],
                    loading,
                    eigenvalue,
                    eigenvalue / len(varying),
                )
            )
    return create_small_dataframe(spark, rows, _COMPONENT_SCHEMA)

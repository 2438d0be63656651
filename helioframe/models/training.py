"""Shared feature engineering and training utilities for the prediction jobs.

The models are ridge regressions on physics-based features, such as the clear-sky index. They are fitted in a single
aggregation over all rows, whereas boosted trees would need hundreds of passes. Every feature is bounded, so
predictions are finite for any sensor value.
"""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.solar import PLAUSIBLE_RANGES

HOLDOUT_YEAR = 2019

# Upper bound on ground-level horizontal irradiance, in W/m^2.
MAX_IRRADIANCE = 2000

_RIDGE_PENALTY = 1e-3


def null_outside_range(value: Column, low: float, high: float) -> Column:
    """Return the value if it is within ``[low, high]``, otherwise null."""
    return F.when(value.between(low, high), value)


def plausible_or_null(name: str) -> Column:
    """Return the named weather measure, with values outside its plausible range set to null."""
    return null_outside_range(F.col(name), *PLAUSIBLE_RANGES[name])


def nullable_features(value: Column, knots: Sequence[float] = ()) -> list[Column]:
    """Encode a nullable value as a missing indicator, the zero-imputed value and one hinge term per knot."""
    terms = [value, *(F.greatest(value - knot, F.lit(0.0)) for knot in knots)]
    return [
        value.isNull().cast("double"),
        *(F.coalesce(term, F.lit(0.0)) for term in terms),
    ]


def cyclic_features(value: Column, period: float) -> list[Column]:
    """Encode a periodic value, such as the hour of the day, as sine and cosine features."""
    angle = value * (2 * math.pi / period)
    return [F.sin(angle), F.cos(angle)]


def fit_and_save(examples: DataFrame, target: Column, path: str) -> bool:
    """Regress ``target`` on the ``inputs`` array and save the model. Return False if ``examples`` is empty."""
    if examples.isEmpty():
        return False
    labelled = examples.select(
        array_to_vector("inputs").alias("features"), target.alias("label")
    )
    LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        labelled
    ).write().overwrite().save(path)
    return True


def predict(examples: DataFrame, path: str) -> DataFrame:
    """Apply the model saved at ``path``, replacing the ``inputs`` array with a ``prediction`` column."""
    with_features = examples.withColumn("features", array_to_vector("inputs"))
    return (
        LinearRegressionModel.load(path)
        .transform(with_features)
        .drop("inputs", "features")
    )


def fit_and_predict(
    training: DataFrame, target: Column, held_out: DataFrame, path: str
) -> DataFrame:
    """Fit and save a model, then ``predict`` the held-out rows. Return no rows if ``training`` is empty."""
    if fit_and_save(training, target, path):
        return predict(held_out, path)
    return (
        held_out.where(F.lit(False)).drop("inputs").withColumn("prediction", F.lit(0.0))
    )


def rmse(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((predicted - actual) ** 2))

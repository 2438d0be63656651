"""Multivariate anomaly detection for faults that fixed rules miss: plausible but mutually inconsistent values.

The baseline model is the covariance of nine signals, which gives each signal's expected value conditional on the
others in the same reading. The ``surprise`` column is the standardized residual from that expected value. Faults
such as a soiled pyranometer dome or a drifting hygrometer produce large residuals throughout the day.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite, clamp
from helioframe.functions.solar import is_daylight
from helioframe.models.training import (
    MAX_IRRADIANCE,
    plausible_or_null,
    null_outside_range,
)
from helioframe.operators.joins import join_lookup
from helioframe.operators.regression import (
    ScalingStats,
    compute_correlation_matrix,
    compute_scaling_stats,
)
from helioframe.operators.reuse import evaluate_once, materialize
from helioframe.operators.tasks import repartition_by_row_count
from helioframe.operators.versions import current_versions
from helioframe.plans.inputs import prepared_readings
from helioframe.sources.tables import read_feed, create_small_dataframe

SIGNALS = (
    "ghi",
    "dni",
    "dhi",
    "clearsky_ghi",
    "temperature",
    "dew_point",
    "relative_humidity",
    "wind_speed",
    "pressure",
)

_STATION_DAY = ("station_id", "date")

# Readings with a larger absolute standardized residual in the initial fit are excluded from the refit as outliers.
_NORMAL_ANOMALY_SCORE = 3.0

# Fraction of each signal's variance added to the diagonal, so the matrix is invertible even with collinear signals.
_NOISE_FLOOR = 1e-5


@dataclass(frozen=True)
class BaselineModel:
    """Scaling statistics and signal correlations of normal readings."""

    scaling: ScalingStats
    correlations: np.ndarray

    @classmethod
    def fit(cls, complete_readings: DataFrame) -> Self:
        """Fit the model on readings with no missing signals."""
        scaling = compute_scaling_stats(complete_readings, SIGNALS)
        return cls(scaling, compute_correlation_matrix(complete_readings, scaling))

    def scaled_signals(self) -> dict[str, Column]:
        """Return the signals standardized to zero mean and unit variance, with missing values imputed as 0."""
        scaled_cols = zip(SIGNALS, self.scaling.scaled())
        return {
            f"scaled_{name}": F.coalesce(value, F.lit(0.0))
            for name, value in scaled_cols
        }

    def surprise_weights(self, present: Iterable[int]) -> dict[int, list[float]]:
        """Return weights mapping ``scaled_signals`` to each present, non-constant signal's standardized residual."""
        valid_indices = [index for index in present if self.scaling.deviations[index]]
        precision = np.linalg.inv(
            self.correlations[np.ix_(valid_indices, valid_indices)]
            + _NOISE_FLOOR * np.eye(len(valid_indices))
        )
        weights = np.zeros((len(valid_indices), len(SIGNALS)))
        weights[:, valid_indices] = precision / np.sqrt(np.diag(precision))[:, None]
        return dict(zip(valid_indices, weights.tolist()))


def sensor_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 4.0,
    max_surprise: float = 10.0,
) -> DataFrame:
    """Compute an anomaly score for each station-day from the inconsistency between its measures.

    ``score`` is the day's highest per-signal RMS standardized residual. It is about 1 on a normal day, and null if
    no signal could be scored. ``suspect_measures`` lists the signals above ``threshold``. All signals in a violated
    relationship are flagged, since the data cannot identify which one is faulty.

    Absolute residuals are capped at ``max_surprise`` so that a single spike does not flag a whole day. This also
    caps the score; increase it to rank severely anomalous days against each other.
    """
    prepared = prepared_readings(spark, data_dir)
    site_pressures = materialize(
        prepared.groupBy("site_id").agg(
            F.avg(plausible_or_null("pressure")).alias("site_pressure")
        )
    )

    # Partition by station-day. Otherwise every task would hold partial aggregates for nearly every day.
    with_date = prepared.withColumn("date", F.col("timestamp").cast("date"))
    partitioned = repartition_by_row_count(
        with_date, _STATION_DAY, read_feed(spark, data_dir).count()
    )
    readings = join_lookup(
        current_versions(partitioned, ["date"]), site_pressures, ["site_id"]
    )
    signals = materialize(readings.select(*_STATION_DAY, *_signal_features()))

    capped_residual = F.least(F.abs("surprise"), F.lit(max_surprise))
    squared_residuals = {
        name: F.when(F.col("signal") == index, capped_residual * capped_residual)
        for index, name in enumerate(SIGNALS)
    }
    scores = (
        surprises(signals, fit_baseline_model(signals))
        .groupBy(*_STATION_DAY)
        .agg(
            *(
                F.sqrt(F.avg(squared)).alias(name)
                for name, squared in squared_residuals.items()
            )
        )
    )
    suspect_measures = F.concat_ws(
        ",", *(F.when(F.col(name) > threshold, name) for name in sorted(SIGNALS))
    )
    return scores.select(
        *_STATION_DAY,
        F.greatest(*SIGNALS).alias("score"),
        (suspect_measures != "").alias("is_anomalous"),
        suspect_measures.alias("suspect_measures"),
    )


def fit_baseline_model(signals: DataFrame) -> BaselineModel:
    """Fit on readings with no missing signals, then refit with outliers removed."""
    complete_readings = signals.where(all_finite(SIGNALS))
    initial_model = BaselineModel.fit(complete_readings)
    scaled_cols = initial_model.scaled_signals()
    inliers = evaluate_once(
        complete_readings.withColumns(scaled_cols), list(scaled_cols)
    )
    for weights in initial_model.surprise_weights(range(len(SIGNALS))).values():
        inliers = inliers.where(
            F.abs(_weighted_sum(scaled_cols, weights)) <= _NORMAL_ANOMALY_SCORE
        )
    return BaselineModel.fit(inliers)


def surprises(signals: DataFrame, model: BaselineModel) -> DataFrame:
    """Return one row per reading and ``signal``, with its standardized residual in ``surprise``.

    Residuals are conditional on the reading's other non-null signals. Weights are precomputed for all 512
    missingness patterns.
    """
    indices = range(len(SIGNALS))
    weight_names = [f"weight_{name}" for name in SIGNALS]
    weight_rows = [
        (presence_mask, signal, *weights)
        for presence_mask in range(1 << len(SIGNALS))
        for signal, weights in model.surprise_weights(
            index for index in indices if presence_mask >> index & 1
        ).items()
    ]
    schema = "pattern int, signal int, " + ", ".join(
        f"{name} double" for name in weight_names
    )

    scaled_cols = model.scaled_signals()
    presence_mask = sum(
        F.isnotnull(SIGNALS[index]).cast("int") * (1 << index) for index in indices
    )
    return (
        signals.withColumns({"pattern": presence_mask, **scaled_cols})
        .join(
            F.broadcast(
                create_small_dataframe(signals.sparkSession, weight_rows, schema)
            ),
            "pattern",
            "left",
        )
        .select(
            *signals.columns,
            "signal",
            _weighted_sum(scaled_cols, map(F.col, weight_names)).alias("surprise"),
        )
    )


def _weighted_sum(names: Iterable[str], weights: Iterable[Column | float]) -> Column:
    return sum(F.col(name) * weight for name, weight in zip(names, weights))


def _signal_features() -> list[Column]:
    """Transform the measures so that their relationships are approximately linear.

    Irradiance is uninformative at night and is set to null. Pressure is centred on the site mean so that altitude
    is not flagged as a fault.
    """
    cos_zenith = F.cos(
        F.radians(null_outside_range(F.col("solar_zenith_angle"), 0, 180))
    )
    is_daytime = is_daylight() | (cos_zenith > 0)

    def clean_irradiance(name: str) -> Column:
        return F.when(is_daytime, null_outside_range(F.col(name), 0, MAX_IRRADIANCE))

    features = {
        "ghi": clean_irradiance("ghi"),
        "dni": clean_irradiance("dni") * clamp(cos_zenith, 0, 1),
        "dhi": clean_irradiance("dhi"),
        "clearsky_ghi": clean_irradiance("clearsky_ghi"),
        "temperature": plausible_or_null("temperature"),
        "dew_point": null_outside_range(F.col("dew_point"), -80, 60),
        "relative_humidity": F.log(plausible_or_null("relative_humidity")),
        "wind_speed": plausible_or_null("wind_speed"),
        "pressure": plausible_or_null("pressure") - F.col("site_pressure"),
    }
    return [features[name].alias(name) for name in SIGNALS]

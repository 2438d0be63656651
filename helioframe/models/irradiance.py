"""Models that estimate GHI from weather measures and forecast it from past measurements."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from helioframe.functions.clock import (
    HOURS_PER_DAY,
    MINUTES_PER_HOUR,
    from_hour_number,
    hour_number,
)
from helioframe.functions.numeric import all_finite, clamp
from helioframe.models.training import (
    HOLDOUT_YEAR,
    MAX_IRRADIANCE,
    cyclic_features,
    fit_and_predict,
    nullable_features,
    plausible_or_null,
    rmse,
    null_outside_range,
)
from helioframe.operators.reuse import materialize
from helioframe.operators.series import with_bounded_window_columns
from helioframe.operators.versions import deduplicate_messages
from helioframe.plans.inputs import daylight_readings, prepared_readings
from helioframe.sources.folders import generate_output_path
from helioframe.sources.results import write_summary

_HUMIDITY_KNOTS = (30, 50, 70, 85)

# Trailing window lengths, in hours, for the forecast's clear-sky index features.
_LOOKBACK_HOURS = (1, 3, 24)
_MIN_CLEARSKY_SUM = 20
_MAX_CLEARNESS = 1.5


def ghi_weather_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Train a daylight GHI model on standard weather measures and predict readings from ``holdout_year`` onwards.

    Writes the ``model`` and its ``held_out_error`` to ``output``. The error is compared with a baseline that
    predicts a constant fraction of clear-sky GHI.
    """
    output = output or generate_output_path(spark, "ghi-model")
    ghi = F.col("ghi")
    clearsky_ghi = F.col("clearsky_ghi")
    is_training = F.col("year") < holdout_year
    readings = deduplicate_messages(
        daylight_readings(spark, data_dir).where(all_finite(["ghi", "clearsky_ghi"]))
    )
    input_cols = [
        "year",
        "month",
        "hour",
        "minute",
        "temperature",
        "relative_humidity",
        "wind_speed",
    ]
    materialized = materialize(
        readings.select("reading_id", ghi, clearsky_ghi, *input_cols)
    )
    examples = materialized.withColumn("inputs", weather_features())

    predictions = _estimate_ghi(examples, is_training, output)
    baseline_ratio = (
        materialized.where(is_training)
        .agg(F.try_divide(F.sum(ghi), F.sum(clearsky_ghi)))
        .scalar()
    )
    _report_errors(
        predictions.withColumn("yardstick", clearsky_ghi * baseline_ratio),
        "yardstick",
        output,
    )
    return predictions.select("reading_id", ghi, "predicted_ghi")


def weather_features() -> Column:
    """Build the weather model's features: cloud cover predictors, each multiplied by clear-sky GHI."""
    clearsky_ghi = clamp(F.col("clearsky_ghi"), 0, MAX_IRRADIANCE)
    predictors = [
        F.lit(1.0),
        clearsky_ghi,
        *nullable_features(
            clamp(null_outside_range(F.col("relative_humidity"), 0, 110), 0, 100),
            _HUMIDITY_KNOTS,
        ),
        *nullable_features(plausible_or_null("temperature")),
        *nullable_features(plausible_or_null("wind_speed")),
        *cyclic_features(F.col("month"), 12),
        *cyclic_features(
            F.col("hour") + F.col("minute") / MINUTES_PER_HOUR, HOURS_PER_DAY
        ),
    ]
    return F.array(*(clearsky_ghi * predictor for predictor in predictors))


def next_hour_ghi_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Forecast each station's mean GHI one hour ahead, from ``holdout_year`` onwards.

    Writes the ``model`` and its ``held_out_error`` to ``output``. The error is compared with a persistence
    baseline that repeats the previous hour's GHI.
    """
    output = output or generate_output_path(spark, "ghi-forecast")
    examples = materialize(build_forecast_examples(prepared_readings(spark, data_dir)))
    forecasts = _estimate_ghi(examples, F.year("hour_start") < holdout_year, output)
    _report_errors(forecasts, "previous_ghi", output)
    return forecasts.select(
        "station_id", "hour_start", "ghi", "previous_ghi", "predicted_ghi"
    )


def build_forecast_examples(readings: DataFrame) -> DataFrame:
    """Return ``ghi``, ``previous_ghi`` and model ``inputs`` for each station-hour whose previous hour has data.

    Clear-sky GHI is the only value the features take from the target hour. It is multiplied by the clear-sky index
    (measured GHI / clear-sky GHI) of the preceding hours.
    """
    ghi = F.col("ghi")
    clearsky_ghi = F.col("cloudless")
    hourly_means = (
        readings.where(all_finite(["ghi"]))
        .groupBy("station_id", hour_number(F.col("timestamp")).alias("position"))
        .agg(
            F.avg(ghi).alias("ghi"),
            F.avg(null_outside_range(F.col("clearsky_ghi"), 0, MAX_IRRADIANCE)).alias(
                "cloudless"
            ),
        )
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        columns = {"previous_ghi": F.max(ghi).over(window.rangeBetween(-1, -1))}
        for hours in _LOOKBACK_HOURS:
            lookback_window = window.rangeBetween(-hours, -1)
            clearsky_sum = F.sum(clearsky_ghi).over(lookback_window)
            ghi_sum = F.sum(F.when(clearsky_ghi.isNotNull(), ghi)).over(lookback_window)
            columns[f"clearness_{hours}"] = F.when(
                clearsky_sum >= _MIN_CLEARSKY_SUM, ghi_sum / clearsky_sum
            )
        return columns

    previous_ghi = clamp(F.col("previous_ghi"), 0, MAX_IRRADIANCE)
    clearsky_indices = [
        clamp(F.col(f"clearness_{hours}"), 0, _MAX_CLEARNESS)
        for hours in _LOOKBACK_HOURS
    ]
    clearsky_index_1h = clearsky_indices[0]
    clearsky_index_24h = clearsky_indices[-1]
    predictors = [
        F.lit(1.0),
        *(term for value in clearsky_indices for term in nullable_features(value)),
        F.coalesce(F.when(clearsky_index_1h.isNull(), clearsky_index_24h), F.lit(0.0)),
    ]
    features = F.array(
        F.when(clearsky_ghi.isNull(), previous_ghi).otherwise(0.0),
        *(F.coalesce(clearsky_ghi, F.lit(0.0)) * predictor for predictor in predictors),
    )
    hour_start = from_hour_number(F.col("position"))
    return (
        with_bounded_window_columns(
            hourly_means,
            ["station_id"],
            "position",
            build_lag_features,
            back=max(_LOOKBACK_HOURS),
        )
        .where(F.isnotnull("previous_ghi"))
        .select(
            "station_id",
            hour_start.alias("hour_start"),
            ghi,
            "previous_ghi",
            features.alias("inputs"),
        )
    )


def _estimate_ghi(examples: DataFrame, is_training: Column, output: str) -> DataFrame:
    target = clamp(F.col("ghi"), 0, MAX_IRRADIANCE)
    held_out = fit_and_predict(
        examples.where(is_training),
        target,
        examples.where(~is_training),
        f"{output}/model",
    )
    return held_out.withColumn("predicted_ghi", F.greatest("prediction", F.lit(0.0)))


def _report_errors(predictions: DataFrame, baseline_col: str, output: str) -> None:
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        rmse(F.col("predicted_ghi"), F.col("ghi")).alias("model_rmse"),
        rmse(F.col(baseline_col), F.col("ghi")).alias(f"{baseline_col}_rmse"),
    )
    write_summary(metrics, f"{output}/held_out_error")

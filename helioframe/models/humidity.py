"""Models that predict relative humidity from the other measures."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.numeric import clamp, finite_or_null, deterministic_uniform
from helioframe.functions.solar import HUMIDITY_EDGES, PLAUSIBLE_RANGES, band
from helioframe.models.training import (
    HOLDOUT_YEAR,
    MAX_IRRADIANCE,
    fit_and_predict,
    nullable_features,
    plausible_or_null,
    rmse,
    null_outside_range,
)
from helioframe.operators.correlation import rank_features
from helioframe.operators.reuse import materialize
from helioframe.operators.tasks import repartition_if_oversized
from helioframe.operators.versions import deduplicate_messages
from helioframe.plans.inputs import daylight_readings, prepared_readings
from helioframe.schema import HUMIDITY_FEATURES, IRRADIANCE_COLUMNS, COLUMN_LABELS
from helioframe.sources.folders import generate_output_path
from helioframe.sources.results import write_summary
from helioframe.sources.tables import create_small_dataframe

# Top-of-atmosphere solar irradiance, in W/m^2.
SOLAR_CONSTANT = 1361

_HUMIDITY = "relative_humidity"
_MIN_SUN_HEIGHT = 0.065

# Lower than any real value, so that a tree can split missing values into a separate branch.
_MISSING_SENTINEL = -1e9
_ROWS_PER_PERMUTATION_GROUP = 5_000
_IMPORTANCE_SCHEMA = (
    "feature string, importance_rank int, rmse_increase double, shuffled_rmse double, model_rmse double, "
    "abs_correlation double"
)


def humidity_band_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Predict the humidity band of daylight readings that lack humidity or date from ``holdout_year`` onwards.

    The bands are ordinal, so a regression model predicts humidity and the prediction is then binned. Writes the
    ``model`` and ``held_out_counts`` (a confusion matrix of true and predicted bands) to ``output``.
    """
    output = output or generate_output_path(spark, "band-model")
    humidity = F.col(_HUMIDITY)
    readings = deduplicate_messages(daylight_readings(spark, data_dir))
    materialized = materialize(
        readings.select(
            "reading_id", "year", humidity, *IRRADIANCE_COLUMNS, "solar_zenith_angle"
        )
    )
    examples = materialized.withColumns(
        {"true_band": band(humidity, HUMIDITY_EDGES), "inputs": sky_features()}
    )

    is_training = (F.col("year") < holdout_year) & F.isnotnull("true_band")
    target = clamp(humidity, *PLAUSIBLE_RANGES[_HUMIDITY])
    held_out = fit_and_predict(
        examples.where(is_training),
        target,
        examples.where(~is_training),
        f"{output}/model",
    )
    predicted_band = band(F.col("prediction"), HUMIDITY_EDGES).alias("predicted_band")
    predictions = held_out.select("reading_id", "true_band", predicted_band)

    band_cols = ["true_band", "predicted_band"]
    confusion_counts = (
        predictions.groupBy(*band_cols)
        .agg(F.count("*").alias("rows"))
        .orderBy(*band_cols)
    )
    write_summary(confusion_counts, f"{output}/held_out_counts")
    return predictions


def sky_features() -> Column:
    """Build the band model's features: irradiance, zenith cosine, clearness index and diffuse fraction.

    Temperature, wind, pressure and albedo are excluded: they mostly identify the site and do not help on a
    held-out year.
    """
    ghi, dni, dhi = (
        null_outside_range(F.col(name), 0, MAX_IRRADIANCE)
        for name in IRRADIANCE_COLUMNS
    )
    cos_zenith = F.cos(
        F.radians(null_outside_range(F.col("solar_zenith_angle"), 0, 180))
    )
    clearness_index = clamp(
        ghi / (SOLAR_CONSTANT * clamp(cos_zenith, _MIN_SUN_HEIGHT, 1)), 0, 1
    )
    diffuse_fraction = clamp(F.try_divide(dhi, ghi), 0, 1)
    features = (ghi, dni, dhi, cos_zenith, clearness_index, diffuse_fraction)
    return F.array(
        *(term for feature in features for term in nullable_features(feature))
    )


def humidity_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 10,
    depth: int = 8,
    holdout_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Rank the eight study features by permutation importance in a random forest that predicts humidity.

    ``rmse_increase`` is the increase in held-out RMSE, in percentage points of humidity, when a feature is permuted
    across readings. ``abs_correlation`` is included to show what a linear fit misses. The train/test split is by
    site-day to avoid leakage, because readings from the same day share the same weather. Returns an empty DataFrame
    if either split is empty.
    """
    is_held_out = (
        deterministic_uniform("site_id", "year", "month", "day", F.lit(seed))
        < holdout_fraction
    )
    readings = materialize(
        deduplicate_messages(
            prepared_readings(spark, data_dir).where(
                plausible_or_null(_HUMIDITY).isNotNull()
            )
        ).select(
            "reading_id",
            _HUMIDITY,
            is_held_out.alias("is_held_out"),
            *(finite_or_null(F.col(name)).alias(name) for name in HUMIDITY_FEATURES),
        )
    )
    split_counts = dict(readings.groupBy("is_held_out").count().collect())
    if len(split_counts) < 2:
        return create_small_dataframe(spark, [], _IMPORTANCE_SCHEMA)

    examples = readings.fillna(_MISSING_SENTINEL, list(HUMIDITY_FEATURES))
    # Limit partition size: training caches each partition as one block, many times its stored size, and scans it
    # once per tree level.
    training = repartition_if_oversized(
        examples.where(~F.col("is_held_out")), ["reading_id"]
    )
    model = RandomForestRegressor(
        labelCol=_HUMIDITY,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="0.6",
        seed=seed,
    ).fit(training.withColumn("features", array_to_vector(F.array(*HUMIDITY_FEATURES))))

    rmse_by_feature = _compute_permutation_errors(
        model, examples.where("is_held_out"), split_counts[True], seed
    )
    model_rmse = rmse_by_feature.pop(None)
    correlations = rank_features(readings, _HUMIDITY, HUMIDITY_FEATURES)
    abs_correlations = dict(correlations.select("feature", "abs_correlation").collect())
    ranked = sorted(rmse_by_feature.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (
            COLUMN_LABELS[name],
            rank,
            permuted_rmse - model_rmse,
            permuted_rmse,
            model_rmse,
            abs_correlations[COLUMN_LABELS[name]],
        )
        for rank, (name, permuted_rmse) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(spark, rows, _IMPORTANCE_SCHEMA)


def _compute_permutation_errors(
    model: RandomForestRegressionModel, held_out: DataFrame, row_count: int, seed: int
) -> dict[str | None, float]:
    """Return the RMSE with each feature permuted in turn, plus the unpermuted RMSE under the key ``None``.

    Rows are randomly assigned to groups of bounded size, and values are cyclically shifted by one row per group.
    """
    num_groups = row_count // _ROWS_PER_PERMUTATION_GROUP + 1
    random_key = deterministic_uniform("reading_id", F.lit(seed))
    window = Window.partitionBy(F.floor(random_key * num_groups)).orderBy(random_key)
    permuted_cols = {
        f"other_{name}": F.coalesce(
            F.lead(name).over(window), F.first(name).over(window)
        )
        for name in HUMIDITY_FEATURES
    }
    permuted_feature = F.col("shuffled")
    features = [
        F.when(permuted_feature == name, F.col(f"other_{name}")).otherwise(F.col(name))
        for name in HUMIDITY_FEATURES
    ]
    permuted_examples = (
        held_out.withColumns(permuted_cols)
        .withColumn("shuffled", F.explode(F.lit([None, *HUMIDITY_FEATURES])))
        .withColumn("features", array_to_vector(F.array(*features)))
    )
    rmse_by_feature = (
        model.transform(permuted_examples)
        .groupBy(permuted_feature)
        .agg(rmse(F.col("prediction"), F.col(_HUMIDITY)))
    )
    return dict(rmse_by_feature.collect())

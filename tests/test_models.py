"""Tests that evaluate the ML jobs on held-out data and injected faults."""

import math

import numpy as np
import pandas as pd
import pytest

from helioframe import jobs
from helioframe.functions.solar import HUMIDITY_EDGES, band_labels
from helioframe.operators.summaries import CONDITION_MEASURES
from tests.odd_network import generate_weather_series
from tests.support import (
    assert_same_rows,
    reading,
    run_spec,
    to_pandas,
    collect_tuples,
    write_tables,
)

PREDICTION_JOBS = [
    jobs.ghi_weather_model,
    jobs.next_hour_ghi_forecast,
    jobs.humidity_band_classifier,
]
ML_JOBS = [
    *PREDICTION_JOBS,
    jobs.humidity_feature_importance,
    jobs.weather_regime_clusters,
    jobs.sensor_anomaly_scores,
]

parametrize_nonempty_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "odd"], indirect=True
)


def rmse(predicted, actual):
    return math.sqrt(((predicted - actual) ** 2).mean())


def load_daylight_messages(data_dir):
    return (
        run_spec("daylight_readings", data_dir)
        .to_pandas()
        .drop_duplicates("reading_id")
        .set_index("reading_id")
    )


def read_report(report_dir):
    (part_file,) = report_dir.glob("*.csv")
    return pd.read_csv(part_file)


@parametrize_nonempty_datasets
def test_weather_model_outperforms_scaled_clear_sky_baseline(spark, data_dir, tmp_path):
    result = to_pandas(
        jobs.ghi_weather_model(spark, data_dir, output=str(tmp_path))
    ).set_index("reading_id")

    df = load_daylight_messages(data_dir)
    df = df[np.isfinite(df.ghi) & np.isfinite(df.clearsky_ghi)]
    train_df = df[df.year < 2019]
    test_df = df[df.year >= 2019]
    assert sorted(result.ghi.items()) == sorted(test_df.ghi.items())
    assert np.isfinite(result.predicted_ghi).all() and (result.predicted_ghi >= 0).all()

    model_rmse = rmse(result.predicted_ghi, result.ghi)
    baseline_rmse = rmse(
        test_df.clearsky_ghi * train_df.ghi.sum() / train_df.clearsky_ghi.sum(),
        test_df.ghi,
    )
    assert read_report(tmp_path / "held_out_error").values[0] == pytest.approx(
        [len(test_df), model_rmse, baseline_rmse]
    )
    assert len(train_df) < 5000 or model_rmse <= 0.9 * baseline_rmse


@parametrize_nonempty_datasets
def test_forecast_outperforms_persistence_baseline(spark, data_dir, tmp_path):
    forecasts = jobs.next_hour_ghi_forecast(
        spark, data_dir, output=str(tmp_path)
    ).toArrow()

    df = run_spec("prepared_readings", data_dir).to_pandas()
    hourly_ghi = (
        df[np.isfinite(df.ghi)]
        .groupby(["station_id", df.timestamp.dt.floor("h")])
        .ghi.mean()
        .to_dict()
    )
    one_hour = np.timedelta64(1, "h")
    examples = [
        (station_id, hour, ghi, hourly_ghi[station_id, hour - one_hour])
        for (station_id, hour), ghi in hourly_ghi.items()
        if (station_id, hour - one_hour) in hourly_ghi
    ]
    assert_same_rows(
        forecasts.drop_columns("predicted_ghi"),
        [row for row in examples if row[1].year >= 2019],
    )

    result = forecasts.to_pandas()
    assert np.isfinite(result.predicted_ghi).all() and (result.predicted_ghi >= 0).all()
    model_rmse = rmse(result.predicted_ghi, result.ghi)
    baseline_rmse = rmse(result.previous_ghi, result.ghi)
    assert read_report(tmp_path / "held_out_error").values[0] == pytest.approx(
        [len(result), model_rmse, baseline_rmse]
    )
    assert len(examples) - len(result) < 5000 or model_rmse <= 0.8 * baseline_rmse


@parametrize_nonempty_datasets
def test_band_classifier_outperforms_majority_class_baseline(spark, data_dir, tmp_path):
    result = to_pandas(
        jobs.humidity_band_classifier(spark, data_dir, output=str(tmp_path))
    ).set_index("reading_id")

    df = load_daylight_messages(data_dir)
    df["true_band"] = df.humidity_band.where(df.relative_humidity.notna(), None)
    is_training = (df.year < 2019) & df.true_band.notna()
    assert sorted(result.true_band.items()) == sorted(
        df.true_band[~is_training].items()
    )
    assert result.predicted_band.isin(band_labels(HUMIDITY_EDGES)).all()

    labeled_df = result.dropna()
    confusion_counts = (
        read_report(tmp_path / "held_out_counts")
        .dropna()
        .set_index(["true_band", "predicted_band"])
    )
    assert confusion_counts.rows.to_dict() == labeled_df.value_counts().to_dict()
    baseline_accuracy = (
        labeled_df.true_band == df.true_band[is_training].mode()[0]
    ).mean()
    assert (
        is_training.sum() < 5000
        or (labeled_df.true_band == labeled_df.predicted_band).mean()
        >= baseline_accuracy + 0.05
    )


@pytest.mark.parametrize(
    ("job", "hidden"),
    [
        (jobs.ghi_weather_model, {"ghi": 5, "dni": 6, "dhi": 7}),
        (
            jobs.next_hour_ghi_forecast,
            {"ghi": 5, "dni": 6, "dhi": 7, "temperature": 8, "relative_humidity": 9},
        ),
        (
            jobs.humidity_band_classifier,
            {"relative_humidity": 5, "dew_point": -30, "clearsky_ghi": 1},
        ),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, hidden):
    *history, noon_reading = generate_weather_series(
        1, 1, "2018-12-20", days=14, step_minutes=60
    )[:-11]
    results = []
    for name, last_reading in (
        ("plain", noon_reading),
        ("changed", noon_reading | hidden),
    ):
        result = job(
            spark,
            write_tables(tmp_path / name, solar_readings=[*history, last_reading]),
        )
        results.append(collect_tuples(result.drop("ghi", "true_band")))
    assert results[0]
    assert_same_rows(*results)


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_predictions_require_at_least_one_training_row(spark, tmp_path, job):
    rows = [reading("2019-06-01 11:00"), reading("2019-06-01 12:00")]
    assert job(spark, write_tables(tmp_path / "none", solar_readings=rows)).isEmpty()

    rows += [reading("2018-06-01 11:00", ghi=0), reading("2018-06-01 12:00")]
    predictions = [
        row[-1]
        for row in collect_tuples(
            job(spark, write_tables(tmp_path / "one", solar_readings=rows))
        )
    ]
    assert predictions and set(predictions) <= {300, "50-70"}


@pytest.mark.parametrize("job", ML_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_feature_importance_detects_nonlinear_relationship(spark, tmp_path):
    rows = generate_weather_series(1, 1, "2018-05-01", days=40, step_minutes=30)
    rows = [
        row | {"relative_humidity": 20 + 8 * (row["wind_speed"] - 3) ** 2}
        for row in rows
    ]
    rows += [
        reading("2018-05-01 12:01", temperature=value, pressure=None)
        for value in (math.nan, math.inf)
    ]
    result = to_pandas(
        jobs.humidity_feature_importance(
            spark, write_tables(tmp_path, solar_readings=rows)
        )
    )

    top_feature, second_feature = (
        result.sort_values("importance_rank").iloc[:2].itertuples()
    )
    assert sorted(result.importance_rank) == list(range(1, 9))
    assert top_feature.feature == "Wind_Speed" and top_feature.abs_correlation < 0.1
    assert top_feature.rmse_increase > 10 > 1 > second_feature.rmse_increase


def reassign_clusters(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def cost(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


@parametrize_nonempty_datasets
def test_regime_clusters_converge_near_best_random_restart_cost(
    spark, data_dir, tmp_path
):
    result = to_pandas(
        jobs.weather_regime_clusters(spark, data_dir, results=str(tmp_path))
    )
    result = result.set_index("reading_id").sort_index()

    features_df = load_daylight_messages(data_dir)[
        list(CONDITION_MEASURES)
    ].sort_index()
    features_df = features_df[np.isfinite(features_df).all(axis=1)]
    assert result[features_df.columns].equals(features_df)

    regimes = result.groupby("regime")
    assert (
        list(regimes.groups) == [1, 2, 3, 4, 5, 6]
        and regimes.ghi.mean().is_monotonic_increasing
    )
    report_df = read_report(tmp_path / "weather_regimes").set_index("regime")
    assert np.allclose(report_df, np.column_stack([regimes.size(), regimes.mean()]))

    points = ((features_df - features_df.mean()) / features_df.std(ddof=0)).to_numpy()
    labels = result.regime.to_numpy()
    assert cost(points, reassign_clusters(points, labels)) > 0.99 * cost(points, labels)
    for seed in range(8):
        reference_labels = np.random.default_rng(seed).integers(6, size=len(points))
        for _ in range(40):
            reference_labels = reassign_clusters(points, reference_labels)
        assert cost(points, labels) <= 1.05 * cost(points, reference_labels)


@pytest.mark.parametrize(
    ("values", "regimes"),
    [
        ([0.1] * 7, 1),
        ([0.1, 0.2, 0.7] * 11, 3),
        ([100, 100.01, 100.02, 100.03, 100.04, 100.05, *[900] * 50], 6),
    ],
    ids=["one point", "three points", "points that nearly coincide"],
)
def test_regime_count_is_capped_by_distinct_points(spark, tmp_path, values, regimes):
    rows = [reading("2018-06-01 12:00", ghi=ghi) for ghi in values]
    result = to_pandas(
        jobs.weather_regime_clusters(spark, write_tables(tmp_path, solar_readings=rows))
    )
    assert list(result.sort_values("ghi").regime.unique()) == list(
        range(1, regimes + 1)
    )


def test_anomaly_scores_detect_injected_faults_that_pass_quality_rules(spark, tmp_path):
    faults = {
        (1, 5): lambda row: {"ghi": round(row["ghi"] * 0.94)},
        (2, 9): lambda row: {"relative_humidity": row["relative_humidity"] * 0.9},
        (3, 14): lambda row: {
            "temperature": row["temperature"] + 2,
            "wind_speed": None,
        },
    }
    rows = [
        row
        for station_id in (1, 2, 3, 4)
        for row in generate_weather_series(station_id, 1, "2018-06-01", 20, 30)
    ]
    rows = [
        row | faults.get((row["station_id"], row["obs_day"]), lambda row: {})(row)
        for row in rows
    ]
    rows.append(reading("2018-06-02 12:01", station_id=4, ghi=1500))
    result = to_pandas(
        jobs.sensor_anomaly_scores(spark, write_tables(tmp_path, solar_readings=rows))
    )

    flagged = {
        (day.station_id, day.date.day): day.suspect_measures
        for day in result[result.is_anomalous].itertuples()
    }
    assert len(result) == 80 and set(flagged) == set(faults)
    assert (
        "ghi" in flagged[1, 5]
        and "relative_humidity" in flagged[2, 9]
        and "temperature" in flagged[3, 14]
    )
    assert "temperature" not in flagged[1, 5] and "ghi" not in flagged[2, 9]


@parametrize_nonempty_datasets
def test_every_station_day_gets_one_anomaly_score(spark, data_dir):
    result = to_pandas(jobs.sensor_anomaly_scores(spark, data_dir))
    station_days = collect_tuples(
        run_spec("daily_insolation", data_dir).select(["station_id", "date"])
    )
    assert sorted(zip(result.station_id, result.date)) == sorted(station_days)
    assert np.isfinite(result.score).all() and result.score.median() < 2

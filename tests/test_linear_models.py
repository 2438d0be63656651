"""Tests that validate the linear models against in-memory NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from helioframe import jobs
from helioframe.schema import GHI_FEATURES, HUMIDITY_FEATURES, COLUMN_LABELS
from tests.odd_network import generate_weather_series
from tests.support import (
    assert_same_rows,
    reading,
    run_spec,
    collect_tuples,
    write_tables,
)

parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "odd", "empty"], indirect=True
)


def load_finite_rows(spec_name, data_dir, columns):
    df = run_spec(spec_name, data_dir).to_pandas()
    return df[np.isfinite(df[list(columns)]).all(axis=1)]


def fit_least_squares(df, target, features):
    """Return the OLS coefficients (intercept first) and residuals, or None if the design matrix is rank deficient."""
    design_matrix = np.column_stack([np.ones(len(df)), df[list(features)]])
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, df[target])
    return (
        (coefficients, df[target] - design_matrix @ coefficients)
        if rank == design_matrix.shape[1]
        else None
    )


@pytest.mark.parametrize("data_dir", ["medium", "odd"], indirect=True)
def test_humidity_model_matches_least_squares_fit(spark, data_dir):
    df = load_finite_rows(
        "prepared_readings", data_dir, ["relative_humidity", *HUMIDITY_FEATURES]
    )
    (intercept, *slopes), residuals = fit_least_squares(
        df, "relative_humidity", HUMIDITY_FEATURES
    )
    fit_stats = (len(df), 1 - residuals.var() / df.relative_humidity.var())

    expected = [("intercept", intercept, None, *fit_stats)]
    for name, slope in zip(HUMIDITY_FEATURES, slopes):
        expected.append(
            (
                COLUMN_LABELS[name],
                slope,
                slope * df[name].std() / df.relative_humidity.std(),
                *fit_stats,
            )
        )
    assert_same_rows(jobs.humidity_linear_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda rows: [row | {"pressure": 0.87} for row in rows],
        lambda rows: [row | {"relative_humidity": 33.3} for row in rows],
        lambda rows: [
            row | {"pressure": 900 + 0.1 * row["ghi"] - row["temperature"]}
            for row in rows
        ],
        lambda rows: rows[20:28],
        lambda rows: [],
    ],
    ids=[
        "constant feature",
        "constant humidity",
        "collinear features",
        "too few rows",
        "no rows",
    ],
)
def test_humidity_model_returns_nulls_for_degenerate_input(spark, tmp_path, spoil):
    rows = spoil(generate_weather_series(1, 1, "2018-06-01", days=3, step_minutes=30))
    result = collect_tuples(
        jobs.humidity_linear_model(spark, write_tables(tmp_path, solar_readings=rows))
    )
    assert [row[1:] for row in result] == [(None, None, len(rows), None)] * 9


@parametrize_all_datasets
def test_site_models_match_least_squares_fits(spark, data_dir):
    expected = []
    for site_id, site_df in load_finite_rows(
        "daylight_readings", data_dir, ["ghi", *GHI_FEATURES]
    ).groupby("site_id"):
        if len(site_df) >= 30:
            fit = fit_least_squares(site_df, "ghi", GHI_FEATURES)
            estimates = (*fit[0], np.sqrt((fit[1] ** 2).mean())) if fit else (None,) * 6
            expected.append((site_id, len(site_df), *estimates))
    assert_same_rows(jobs.site_ghi_models(spark, data_dir), expected)


def test_degenerate_sites_do_not_affect_other_site_models(spark, tmp_path):
    base_rows = [
        row
        for row in generate_weather_series(1, 1, "2018-06-01", days=3, step_minutes=30)
        if row["ghi"] > 0
    ][:40]
    rows = [
        *(
            row
            | {"site_id": 1, "ghi": 100 + 2 * row["temperature"] - row["wind_speed"]}
            for row in base_rows
        ),
        *(row | {"site_id": 2, "ghi": 0.87} for row in base_rows),
        *(row | {"site_id": 3, "wind_speed": 0.87} for row in base_rows),
        *(
            row | {"site_id": 4, "wind_speed": 0.3 * row["temperature"] + 1}
            for row in base_rows
        ),
        *(row | {"site_id": 5} for row in base_rows[:29]),
    ]
    assert_same_rows(
        jobs.site_ghi_models(spark, write_tables(tmp_path, solar_readings=rows)),
        [
            (1, 40, 100, 2, 0, 0, -1, 0),
            (2, 40, 0.87, 0, 0, 0, 0, 0),
            (3, 40, *[None] * 6),
            (4, 40, *[None] * 6),
        ],
    )


@parametrize_all_datasets
def test_principal_components_match_leading_singular_vectors(spark, data_dir):
    features = ["relative_humidity", *HUMIDITY_FEATURES]
    df = load_finite_rows("prepared_readings", data_dir, features)[features]

    expected = []
    if len(df):
        _, singular_values, vectors = np.linalg.svd(
            (df - df.mean()) / df.std(ddof=0), full_matrices=False
        )
        for component, (eigenvalue, vector) in enumerate(
            zip(singular_values[:3] ** 2 / len(df), vectors), 1
        ):
            loadings = vector * np.sign(max(vector, key=abs))
            for name, loading in zip(features, loadings):
                expected.append(
                    (
                        component,
                        COLUMN_LABELS[name],
                        loading,
                        eigenvalue,
                        eigenvalue / 9,
                    )
                )
    assert_same_rows(jobs.weather_principal_components(spark, data_dir), expected)


def test_principal_components_exclude_constant_features(spark, tmp_path):
    rows = [reading("2018-06-01 12:00", temperature=value) for value in (1, 2, 4)]
    result = jobs.weather_principal_components(
        spark, write_tables(tmp_path, solar_readings=rows)
    )
    assert_same_rows(result, [(1, "Temperature", 1, 1, 1)])


@parametrize_all_datasets
def test_station_month_effects_match_closed_form_ridge_solution(spark, data_dir):
    df = load_finite_rows("daylight_readings", data_dir, ["ghi"])
    one_hot_df = pd.concat(
        {"station": pd.get_dummies(df.station_id), "month": pd.get_dummies(df.month)},
        axis=1,
    )
    matrix = one_hot_df.to_numpy(float)
    mean = df.ghi.mean()
    effects = np.linalg.solve(
        matrix.T @ matrix + np.eye(matrix.shape[1]), matrix.T @ (df.ghi - mean)
    )

    expected = [
        (
            *level,
            one_hot_df[level].sum(),
            df.ghi[one_hot_df[level]].mean(),
            mean + effect,
        )
        for level, effect in zip(one_hot_df.columns, effects)
    ]
    assert_same_rows(jobs.station_month_effects(spark, data_dir), expected)


@parametrize_all_datasets
def test_gain_matches_huber_loss_minimizer_found_by_bisection(spark, data_dir):
    df = run_spec("daylight_readings", data_dir).to_pandas()
    df["expected"] = df.dhi + df.dni * np.cos(np.radians(df.solar_zenith_angle))
    df = df[
        (df.solar_zenith_angle < 75)
        & (df.expected > 50)
        & np.isfinite(df.ghi + df.expected)
    ]

    expected = []
    for station_id, station_df in df.groupby("station_id"):
        x = station_df.expected.to_numpy()
        y = station_df.ghi.to_numpy()
        low, high = 0.0, 100.0
        for _ in range(80):
            mid = (low + high) / 2
            low, high = (
                (mid, high) if x @ np.clip(y - mid * x, -10, 10) > 0 else (low, mid)
            )
        if len(station_df) >= 10:
            expected.append((station_id, len(station_df), high, x @ y / (x @ x)))
    assert_same_rows(jobs.robust_station_gain(spark, data_dir), expected)


def test_gain_uses_smallest_minimizer_and_is_robust_to_outliers(spark, tmp_path):
    def make_readings(station_id, ghi_values):
        return [
            reading(
                "2018-06-01 12:00", station_id=station_id, dni=0, dhi=100.1, ghi=ghi
            )
            for ghi in ghi_values
        ]

    rows = (
        make_readings(1, [70.7] * 5 + [400.3] * 5)
        + make_readings(2, [90] * 20 + [1500, 3.4e38])
        + make_readings(3, [90] * 9)
    )
    result = jobs.robust_station_gain(
        spark, write_tables(tmp_path, solar_readings=rows)
    )
    assert_same_rows(
        result.drop("plain_gain"), [(1, 10, 80.7 / 100.1), (2, 22, 91 / 100.1)]
    )

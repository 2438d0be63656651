"""Boundary condition tests with hand-calculated expected results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helioframe import jobs
from tests.support import (
    HEADER_LINE,
    make_bronze_lines,
    assert_same_rows,
    to_datetime,
    csv_line,
    make_bronze_file,
    reading,
    collect_tuples,
    write_tables,
)

START = to_datetime("2018-06-01 06:00")


def after(minutes):
    return START + timedelta(minutes=minutes)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, rows, **tables: job(
        spark, write_tables(tmp_path, solar_readings=rows, **tables)
    )


def test_gap_of_exactly_one_hour_does_not_end_session(run):
    sessions_df = run(
        jobs.stream_sunshine_sessions,
        [reading(after(minutes)) for minutes in (0, 60, 121)],
    )
    assert_same_rows(
        sessions_df,
        [(1, START, after(60), 2, 400, 300), (1, after(121), after(121), 1, 400, 300)],
    )


def test_interpolates_between_readings_exactly_three_hours_apart(run):
    temperature_by_minute = {0: 10, 45: None, 180: 22, 200: None, 361: 30}
    rows = [
        reading(after(minutes), temperature=value)
        for minutes, value in temperature_by_minute.items()
    ]
    interpolated_df = (
        run(jobs.short_gap_interpolation, rows)
        .orderBy("timestamp")
        .select("temperature", "filled_values")
    )
    assert collect_tuples(interpolated_df) == [
        (10, 0),
        (13, 1),
        (22, 0),
        (None, 0),
        (30, 0),
    ]


def test_sensor_is_flagged_as_stuck_after_exactly_six_hours(run):
    rows = [
        reading(
            after(minutes),
            station_id=station_id,
            relative_humidity=minutes,
            wind_speed=minutes,
        )
        for station_id, last_minute in ((1, 360), (2, 359), (3, 361))
        for minutes in (0, 60, 120, 180, 240, 300, last_minute)
    ]
    assert collect_tuples(run(jobs.stuck_sensor_runs, rows)) == [
        (1, "temperature", START, after(360), 15, 7)
    ]


def test_readings_exactly_one_interval_apart_have_no_gap(run):
    station = {"station_id": 1, "site_id": 1, "interval_minutes": 30}
    gaps_df = run(
        jobs.reading_gaps,
        [reading(after(minutes)) for minutes in (0, 30, 61, 151)],
        solar_stations=[station],
    )
    assert_same_rows(
        gaps_df, [(1, after(30), after(61), 31, 1), (1, after(61), after(151), 90, 2)]
    )


def test_peaks_include_all_ties_at_threshold(run):
    peaks_df = run(
        jobs.peak_ghi_conditions,
        [reading(START, ghi=ghi) for ghi in [100] * 17 + [700, 700, 1000]],
    )
    expected = [(False, 700, 17, 100), (True, 700, 3, 800)]
    assert_same_rows(
        peaks_df.select("is_peak", "threshold_ghi", "rows", "avg_ghi"), expected
    )


def test_median_of_even_count_averages_two_middle_values(run):
    outliers_df = run(
        jobs.temperature_outliers,
        [reading(START, temperature=value) for value in (9, 10, 12, 14, 15, 60)],
    )
    expected = [(60, 13, 2.5, 47 / 3.7065)]
    assert_same_rows(
        outliers_df.select("temperature", "median_temperature", "mad", "score"),
        expected,
    )


def test_speedup_uses_latest_completed_baseline(run):
    runs = [
        (1, True, 0, 9.0),
        (2, True, 10, 5.0),
        (3, True, 20, None),
        (4, False, 5, 1.0),
    ]
    run_log = [
        {
            "run_id": run_id,
            "comparison_id": 1,
            "is_baseline": is_baseline,
            "started_at": after(minutes),
        }
        | {"load_time_s": seconds, "processing_time_s": 1.0}
        for run_id, is_baseline, minutes, seconds in runs
    ]
    speedups_df = run(jobs.run_speedup, [], run_log=run_log).select("run_id", "speedup")
    assert_same_rows(speedups_df, [(1, 1), (2, 1), (3, 1), (4, 3)])


def test_peer_average_keeps_precision_with_extreme_values(run):
    bias_df = run(
        jobs.station_ghi_bias,
        [reading(START, ghi=3.4e38), reading(START, station_id=2, ghi=1e9)],
    )
    assert_same_rows(
        bias_df.select("station_id", "avg_peer_ghi"), [(1, 1e9), (2, 3.4e38)]
    )


def test_regimes_are_ordered_by_ghi_despite_extreme_outlier(run):
    rng = random.Random(1)
    measures = ("ghi", "temperature", "relative_humidity", "wind_speed")
    rows = [
        reading(START, **{name: rng.uniform(1, 100) for name in measures})
        for _ in range(200)
    ]
    regimes_df = run(jobs.weather_regime_clusters, [*rows, reading(START, ghi=3.4e38)])
    avg_ghi_df = (
        regimes_df.groupBy("regime").agg(F.avg("ghi").alias("ghi")).orderBy("ghi")
    )
    assert [regime for regime, _ in collect_tuples(avg_ghi_df)] == [1, 2, 3, 4, 5, 6]


def test_backfill_deduplication_prefers_feed_then_latest_file_line(run):
    lines = make_bronze_lines(
        5,
        [
            HEADER_LINE,
            csv_line(START, ghi=1),
            csv_line(after(5), ghi=2),
            csv_line(after(5), ghi=3),
        ],
    )
    tables = {
        "bronze_lines": lines,
        "bronze_files": [make_bronze_file(5, 1, "2019-01-01")],
    }
    merged_df = run(jobs.silver_backfill_from_files, [reading(START)], **tables)
    assert_same_rows(
        merged_df.select("timestamp", "source", "ghi"),
        [(START, "feed", 300), (after(5), "file", 3)],
    )


def test_site_hours_are_marked_measured_filled_or_missing(run):
    rows = [
        reading(START, ghi=100),
        reading(after(30), ghi=200),
        reading(START, station_id=2, ghi=450),
    ]
    hourly_df = run(
        jobs.gold_site_irradiance, [*rows, reading(after(24 * 60), ghi=500)]
    )
    expected = [
        ("measured", 2, 300, 1),
        ("measured", 1, 500, 1),
        ("filled", 0, 400, 28),
        ("missing", 0, None, 690),
    ]
    assert_same_rows(hourly_df.groupBy("source", "stations", "ghi").count(), expected)


def test_zero_tilt_maximizes_yield_when_overcast(run):
    overcast_reading = reading(
        START, ghi=500, dni=0, dhi=500, temperature=10, surface_albedo=7
    )
    yields_df = run(
        jobs.panel_yield_by_tilt,
        [overcast_reading],
        solar_sites=[{"site_id": 1, "latitude": -30.0}],
    )
    assert_same_rows(
        yields_df.where("tilt IN (0, 90)"),
        [(1, 6, 0, 1, 0.5, True), (1, 6, 90, 1, 0.3072, False)],
    )

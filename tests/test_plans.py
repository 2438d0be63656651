"""Test the physical plan properties that determine performance at scale."""

import math
import re

import pytest

from helioframe import jobs, load_prepared
from helioframe.plans.inputs import prepared_readings
from helioframe.plans.report.studies import aggregate_ghi_study_totals
from tests.support import (
    HEADER_LINE,
    csv_line,
    physical_plan,
    reading,
    write_csv,
    write_tables,
)

# The JVM does not JIT-compile methods above this bytecode size; it interprets them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000

SINGLE_SCAN_JOBS = [
    "approx_daylight_quantiles",
    "clear_sky_summary",
    "conflicting_readings",
    "daily_insolation",
    "diurnal_profile",
    "ghi_correlations",
    "ghi_ramp_events",
    "hourly_resample",
    "humidity_anomaly_correlations",
    "humidity_band_by_month",
    "humidity_band_summary",
    "lagged_humidity_ghi_correlation",
    "low_sun_spells",
    "measure_profile",
    "monthly_conditions",
    "monthly_daylight_profile",
    "plausibility_flags",
    "prepare_observations",
    "rejection_summary",
    "seasonal_humidity_correlations",
    "short_gap_interpolation",
    "site_ghi_models",
    "site_humidity_rankings",
    "site_monthly_conditions",
    "stratified_daylight_sample",
    "stuck_sensor_runs",
    "typical_year_months",
    "year_over_year_ghi",
]
SERIES_JOBS = [
    "daily_insolation",
    "ghi_ramp_events",
    "short_gap_interpolation",
    "stuck_sensor_runs",
]


@pytest.fixture(autouse=True)
def final_plans(settings):
    """Disable AQE so plans are final before execution, and avoid truncating plan metadata."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


def max_codegen_method_size(df):
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_job_scans_once_and_is_jit_compilable(spark, small_dir, name):
    result = getattr(jobs, name)(spark, small_dir)
    plan = physical_plan(result)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
    assert max_codegen_method_size(result) < JIT_METHOD_SIZE_LIMIT


def test_monthly_profile_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>",
        physical_plan(jobs.monthly_daylight_profile(spark, small_dir)),
    ).groups()
    assert (
        "IsNotNull(ghi)" in pushed_filters
        and "LessThanOrEqual(obs_year,9999)" in pushed_filters
    )
    assert [
        name for name in re.findall(r"(\w+):", read_schema) if "obs_" not in name
    ] == ["temperature", "dhi", "dni", "ghi"]


@pytest.mark.parametrize(
    ("values", "kept", "months"),
    [([0, math.nan], 2, 1), ([-1, math.nan], 1, 1), ([-0.0, -1], 1, 0)],
)
def test_parquet_data_skipping_preserves_matching_rows(
    spark, tmp_path, values, kept, months
):
    data_dir = write_tables(
        tmp_path,
        solar_readings=[reading("2018-06-01 00:00", ghi=ghi) for ghi in values],
    )
    assert jobs.prepare_observations(spark, data_dir).count() == kept
    assert jobs.monthly_daylight_profile(spark, data_dir).count() == months


def test_humidity_correlations_aggregate_in_single_codegen_stage(spark, small_dir):
    plan = physical_plan(jobs.humidity_correlations(spark, small_dir))
    assert plan.count("FileScan") == 1 and "*(1) HashAggregate" in plan


def test_ghi_study_aggregates_in_single_codegen_stage(spark, small_dir):
    totals_df = aggregate_ghi_study_totals(prepared_readings(spark, small_dir))
    plan = physical_plan(totals_df)
    assert plan.count("FileScan") == 1 and "*(1) HashAggregate" in plan
    assert max_codegen_method_size(totals_df) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("use_schema", [True, False])
def test_csv_cleaning_does_not_shuffle(spark, tmp_path, use_schema):
    bronze_path = write_csv(
        tmp_path / "in.csv", [HEADER_LINE, csv_line("2018-06-01 12:00")]
    )
    prepared_df = load_prepared(spark, bronze_path, use_schema=use_schema)
    assert not re.search(r"\bExchange", physical_plan(prepared_df))
    assert max_codegen_method_size(prepared_df) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_windows_are_not_partitioned_by_station_alone(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_block" in line or "_rank" in line for line in windows)


@pytest.mark.parametrize(
    "name", ["hourly_resample", "stratified_daylight_sample", "top_ghi_readings"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(getattr(jobs, name)(spark, small_dir)),
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [("reading_gaps", 2, 3), ("station_ghi_bias", 1, 2), ("run_speedup", 1, 1)],
)
def test_lag_and_group_aggregate_jobs_have_expected_scan_and_shuffle_counts(
    spark, small_dir, name, scans, shuffles
):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange", plan))) == (
        scans,
        shuffles,
    )

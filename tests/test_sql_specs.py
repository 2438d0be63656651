"""Test every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from helioframe import jobs
from helioframe.specs import has_spec
from tests.support import assert_matches_spec, is_cache_empty, reading, write_tables

ORDERED_JOBS = {
    "humidity_band_summary",
    "humidity_study",
    "monthly_conditions",
    "monthly_daylight_profile",
    "prepared_preview",
}
SPLITTING_JOBS = [
    "bronze_feed_reconciliation",
    "daily_insolation",
    "ghi_ramp_events",
    "humidity_rank_correlations",
    "load_and_prepare_inferred",
    "low_sun_spells",
    "peak_ghi_conditions",
    "reading_gaps",
    "short_gap_interpolation",
    "silver_incremental_append",
    "stream_sunshine_sessions",
    "stuck_sensor_runs",
    "temperature_outliers",
    "top_ghi_readings",
]


@pytest.mark.parametrize("data_dir", ["medium", "odd", "empty"], indirect=True)
@pytest.mark.parametrize("name", [name for name in jobs.__all__ if has_spec(name)])
def test_job_matches_sql_spec(spark, name, data_dir):
    assert_matches_spec(
        getattr(jobs, name)(spark, data_dir),
        name,
        data_dir,
        ordered=name in ORDERED_JOBS,
    )
    assert is_cache_empty(spark)
    assert not spark.streams.active


def test_extreme_reading_does_not_cause_precision_loss_in_station_bias(spark, tmp_path):
    rows = [
        reading("2018-06-01 12:00", station_id=station_id, ghi=ghi)
        for station_id, ghi in enumerate((3.4e38, 100, 300))
    ]
    data_dir = write_tables(tmp_path, solar_readings=rows)
    assert_matches_spec(
        jobs.station_ghi_bias(spark, data_dir), "station_ghi_bias", data_dir
    )

"""Tests that validate sketches, samples and confidence intervals against exact results."""

import numpy as np
import pytest

from helioframe import jobs
from helioframe.plans.estimates.sketches import (
    QUANTILE_MEASURES,
    QUANTILES,
    estimate_coverage,
)
from tests.odd_network import generate_weather_series
from tests.support import (
    assert_same_rows,
    reading,
    run_spec,
    to_pandas,
    collect_tuples,
    write_tables,
)

parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "odd", "empty"], indirect=True
)


@parametrize_all_datasets
def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(jobs.approx_daylight_quantiles(spark, data_dir))
    }

    for (site_id, month), group in (
        run_spec("daylight_readings", data_dir)
        .to_pandas()
        .groupby(["site_id", "month"])
    ):
        for measure in QUANTILE_MEASURES:
            values = group[measure][np.isfinite(group[measure])].to_numpy()
            if not len(values):
                continue
            count, *estimates = actual.pop((site_id, month, measure))
            assert count == len(values) and estimates == sorted(estimates)
            for quantile, estimate in zip(QUANTILES.values(), estimates):
                tolerance = 0.01 * count + 1
                assert estimate in values
                assert (
                    (values < estimate).sum() + 1 - tolerance
                    <= quantile * count
                    <= (values <= estimate).sum() + tolerance
                )
    assert not actual


@parametrize_all_datasets
def test_approx_coverage_is_close_to_exact_distinct_counts(spark, data_dir):
    actual = {
        site_id: counts
        for site_id, *counts in collect_tuples(
            jobs.approx_network_coverage(spark, data_dir)
        )
    }

    readings = collect_tuples(
        run_spec("prepared_readings", data_dir).select(
            ["site_id", "station_id", "timestamp"]
        )
    )
    assert set(actual) == {site_id for site_id, _, _ in readings}
    for site_id, (row_count, *estimates) in actual.items():
        site_keys = [
            (station_id, ts.date(), ts)
            for row_site_id, station_id, ts in readings
            if row_site_id == site_id
        ]
        assert row_count == len(site_keys)
        assert estimates == [
            pytest.approx(len({key[:prefix_len] for key in site_keys}), rel=0.05, abs=2)
            for prefix_len in (1, 2, 3)
        ]


def test_correction_received_in_later_month_does_not_increase_coverage(spark, tmp_path):
    rows = [
        reading("2018-01-31 12:00"),
        reading("2018-01-31 12:00", received_at="2018-03-01", ghi=1),
    ]
    summaries_path = str(tmp_path / "summaries")
    jobs.approx_network_coverage(
        spark, write_tables(tmp_path, solar_readings=rows), summaries=summaries_path
    )

    summaries_df = spark.read.parquet(summaries_path)
    assert summaries_df.count() == 2
    assert collect_tuples(estimate_coverage(summaries_df)) == [(1, 2, 1, 1, 1)]


@parametrize_all_datasets
def test_sample_covers_and_represents_every_stratum(spark, data_dir):
    result = jobs.stratified_daylight_sample(spark, data_dir).toArrow()
    sample = result.to_pandas()
    daylight_table = run_spec("daylight_readings", data_dir)
    population = daylight_table.to_pandas().drop_duplicates("reading_id")

    source_rows_by_id = {
        row[0]: row
        for row in collect_tuples(daylight_table.select(result.column_names[:-1]))
    }
    assert_same_rows(
        result.drop_columns("weight"),
        [source_rows_by_id[key] for key in set(sample.reading_id)],
    )
    assert sample.weight.sum() == pytest.approx(len(population))
    for (month, band), stratum in population.groupby(["month", "humidity_band"]):
        stratum_sample = sample[
            (sample.month == month) & (sample.humidity_band == band)
        ]
        assert len(stratum_sample) == min(len(stratum), 200)
        assert np.allclose(stratum_sample.weight, len(stratum) / len(stratum_sample))
        if np.isfinite(stratum.ghi).all():
            assert (
                abs(stratum_sample.ghi.mean() - stratum.ghi.mean())
                <= 0.35 * stratum.ghi.std(ddof=0) + 1e-9
            )


@parametrize_all_datasets
def test_bootstrap_intervals_are_consistent_with_block_standard_error(spark, data_dir):
    actual = to_pandas(jobs.monthly_ghi_bootstrap(spark, data_dir)).set_index("month")

    daylight_df = run_spec("daylight_readings", data_dir).to_pandas()
    assert set(actual.index) == set(daylight_df.month)
    for month, month_df in daylight_df.groupby("month"):
        row = actual.loc[month]
        mean = month_df.ghi.mean(skipna=False)
        blocks = month_df.groupby(["site_id", "year", "day"]).ghi.agg(["sum", "size"])
        assert (row.blocks, row.avg_ghi) == pytest.approx(
            (len(blocks), mean), nan_ok=True
        )
        if len(blocks) == 1:
            assert np.isnan([row.ci_low, row.ci_high]).all()
        elif np.isfinite(mean):
            assert row.ci_low <= row.ci_high
        if len(blocks) >= 30:
            standard_error = np.sqrt(
                ((blocks["sum"] - mean * blocks["size"]) ** 2).sum()
            ) / len(month_df)
            assert 1.2 <= (mean - row.ci_low) / standard_error <= 3
            assert 1.2 <= (row.ci_high - mean) / standard_error <= 3


@pytest.mark.parametrize(
    "job", [jobs.stratified_daylight_sample, jobs.monthly_ghi_bootstrap]
)
def test_sampling_depends_on_seed_but_not_row_order(spark, tmp_path, job):
    rows = generate_weather_series(1, 1, "2018-06-01", days=20, step_minutes=10)
    original_dir = write_tables(tmp_path / "forwards", solar_readings=rows)
    reversed_dir = write_tables(tmp_path / "backwards", solar_readings=rows[::-1])

    result = collect_tuples(job(spark, original_dir))
    assert_same_rows(job(spark, reversed_dir), result)
    assert sorted(collect_tuples(job(spark, original_dir, seed=1))) != sorted(result)

"""Test the batch report on a small synthetic CSV file whose results can be verified by hand."""

import csv
import time
from contextlib import nullcontext

import pytest

from helioframe import (
    compare_scenarios,
    jobs,
    load_prepared,
    profile_by_month,
    shared_working_set,
)
from helioframe.cli import main
from helioframe.plans.report.comparisons import run_trial
from tests.support import (
    HEADER_LINE,
    assert_matches_spec,
    is_cache_empty,
    run_spec,
    collect_tuples,
    write_csv,
)

VALID_LINES = [
    "2017,1,1,0,0,-4,0,0,0,-6,0,0,0,90,150,0.5,1000,1,",
    "2017,1,15,12,0,2,50,500,250,-3,40,200,100,70,72,0.5,1000,4,",
    "2018,1,15,12,30,4,50,500,250,-5,60,400,200,50,70,0.25,1000,2,",
    "2018,6,21,12,0,26,100,900,900,7,120,800,800,30,28,0.125,1000,3,",
    "2019,6,21,13,0,30,100,900,900,9,100,900,900,29.5,30,0.125,1000,5,",
    "2019,6,22,9,0,,90,700,600,10,140,100,400,49.5,50,0.125,1000,1,",
    "2019,7,1,10,0,22,90,800,700,11,150,500,600,,40,0.125,1000,2,",
    "2020,2,29,12,0,6,60,600,400,0,80,300,300,69.5,60,0.25,1000,oops,",
]
INVALID_LINES = [
    "2018,2,29,12,0,5,60,600,400,0,80,300,300,60,60,0.25,990,2,",
    "2018,3,1,24,0,5,60,600,400,0,80,300,300,60,60,0.25,990,2,",
    "2018,3,1,12,,5,60,600,400,0,80,300,300,60,60,0.25,990,2,",
    "2018,3,3,12,0,5,60,600,400,0,80,-1,300,60,60,0.25,990,2,",
    "2018,3,5,12,0,5,60,600,400,0,80,300,,60,60,0.25,990,2,",
]
EXPECTED_PROFILE = [
    [1, 150, 300, 50, 3],
    [2, 300, 300, 80, 6],
    [6, 700, 600, 120, 28],
    [7, 600, 500, 150, 22],
]


def read_result(table_dir):
    """Return a result table's header and rows, parsing numbers as floats rounded to six decimal places."""

    def parse_cell(cell):
        try:
            return round(float(cell), 6)
        except ValueError:
            return cell

    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(table_dir.glob("*.csv"))
    ]
    return parts[0][0], [
        [parse_cell(cell) for cell in row] for part in parts for row in part[1:]
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the report, overwriting partial output from an interrupted run, and return the results directory."""
    root = tmp_path_factory.mktemp("report")
    bronze_path = write_csv(
        root / "bronze.csv", [HEADER_LINE, *VALID_LINES, *INVALID_LINES]
    )
    for output_dir in (
        "silver",
        "results/baseline_monthly",
        "results/experiment_metrics",
    ):
        write_csv(root / output_dir / "part-0.csv", ["half", "written"])
    main(
        [
            "report",
            "--bronze",
            bronze_path,
            "--silver",
            str(root / "silver"),
            "--results",
            str(root / "results"),
        ]
    )
    return root / "results"


def test_report_writes_silver_and_eight_result_tables(spark, results):
    assert spark.read.parquet(str(results.parent / "silver")).count() == len(
        VALID_LINES
    )
    assert len(list(results.iterdir())) == 8


@pytest.mark.parametrize("table", ["baseline_monthly", "optimized_monthly"])
def test_monthly_profiles_aggregate_across_years_and_exclude_nighttime(results, table):
    assert read_result(results / table) == (
        ["month", "avg_ghi", "avg_dni", "avg_dhi", "avg_temperature"],
        EXPECTED_PROFILE,
    )


def test_months_are_sorted_by_ghi_descending_with_nulls_as_empty_cells(results):
    _, rows = read_result(results / "research_monthly_ghi")
    assert rows == [
        [6, 700, 28, 36.333333, 3],
        [7, 600, 22, "", 2],
        [2, 300, 6, 69.5, ""],
        [1, 150, 3, 60, 3],
    ]


def test_humidity_bands_include_lower_bound_and_sort_lexicographically(results):
    _, rows = read_result(results / "research_humidity_bands")
    assert rows == [
        ["30-50", 600, 26, 2],
        ["50-70", 250, 5, 2],
        ["<30", 900, 30, 1],
        [">=70", 350, 12, 2],
    ]


def test_correlations_include_nighttime_and_rank_constant_column_last(results):
    assert read_result(results / "research_ghi_correlations")[1] == [
        [0.992891, -0.905024, -0.822143, 0.499696]
    ]
    assert [
        row[:2] for row in read_result(results / "relative_humidity_correlations")[1]
    ] == [
        ["Temperature", -0.921345],
        ["GHI", -0.905024],
        ["Solar_Zenith_Angle", 0.886442],
        ["Surface_Albedo", 0.863196],
        ["DNI", -0.858306],
        ["DHI", -0.794655],
        ["Wind_Speed", -0.488242],
        ["Pressure", ""],
    ]


@pytest.mark.parametrize(
    ("table", "label", "total", "variants"),
    [
        (
            "experiment_metrics",
            "scenario",
            "total_pipeline_time_s",
            ("baseline", "optimized"),
        ),
        ("bronze_vs_silver_metrics", "layer", "total_time_s", ("bronze", "silver")),
    ],
)
def test_metrics_use_current_run_when_run_log_is_missing(
    results, table, label, total, variants
):
    header, rows = read_result(results / table)
    runs = {run[label]: run for run in (dict(zip(header, row)) for row in rows)}
    baseline, candidate = (runs.pop(variant) for variant in variants)
    speedup_col = f"speedup_vs_{variants[0]}"

    assert not runs and baseline["rows_processed"] == candidate[
        "rows_processed"
    ] == len(VALID_LINES)
    assert baseline[speedup_col] == 1 and candidate[speedup_col] == pytest.approx(
        baseline[total] / candidate[total], abs=1e-4
    )
    assert candidate["rows_per_second"] == pytest.approx(
        len(VALID_LINES) / candidate[total], rel=0.01, abs=0.01
    )


def test_metrics_use_run_log_when_present(spark, small_dir, tmp_path):
    jobs.solar_batch_report(spark, small_dir, results=str(tmp_path))
    rows = (
        read_result(tmp_path / "experiment_metrics")[1]
        + read_result(tmp_path / "bronze_vs_silver_metrics")[1]
    )
    expected = {
        run[0]: "" if run[-1] is None else run[-1]
        for run in collect_tuples(run_spec("run_speedup", small_dir))
    }
    assert {row[0]: row[-1] for row in rows} == expected


def test_report_fails_on_missing_input_before_overwriting_output(spark, tmp_path):
    existing_file = tmp_path / "silver" / "part-0.parquet"
    write_csv(existing_file, ["earlier output"])
    with pytest.raises(SystemExit, match="bronze input is missing"):
        main(
            [
                "report",
                "--bronze",
                f"{tmp_path}/nowhere",
                "--silver",
                str(existing_file.parent),
                "--results",
                str(tmp_path),
            ]
        )
    with pytest.raises(FileNotFoundError, match="bronze input is missing"):
        jobs.solar_batch_report(spark, str(tmp_path), silver=str(existing_file.parent))
    assert existing_file.exists()


def test_cached_working_set_does_not_reread_source(spark, tmp_path):
    bronze_path = write_csv(tmp_path / "bronze.csv", [HEADER_LINE, *VALID_LINES])
    with shared_working_set(load_prepared(spark, bronze_path)) as df:
        assert df.count() == len(VALID_LINES)
        write_csv(tmp_path / "bronze.csv", [HEADER_LINE])
        assert [
            list(row) for row in collect_tuples(profile_by_month(df))
        ] == EXPECTED_PROFILE
    assert is_cache_empty(spark)


def test_working_set_is_unpersisted_when_analysis_fails(spark, small_dir):
    def failing_analysis(df):
        assert not is_cache_empty(spark)
        raise ZeroDivisionError

    with pytest.raises(ZeroDivisionError):
        jobs.working_set(
            spark, small_dir, analyses=[lambda df: df.count(), failing_analysis]
        )
    assert is_cache_empty(spark)


def test_working_set_can_cluster_rows_by_month(spark, odd_dir):
    df = jobs.working_set(spark, odd_dir, by_month=True)
    months = [month for (month,) in collect_tuples(df.select("month"))]
    assert months == sorted(months)
    assert_matches_spec(df, "working_set", odd_dir)


def test_scenarios_differ_when_header_order_does_not_match_schema(spark, tmp_path):
    swapped_header = HEADER_LINE.replace(",DHI,DNI,GHI,", ",GHI,DNI,DHI,")
    baseline, optimized = compare_scenarios(
        spark,
        write_csv(tmp_path / "in.csv", [swapped_header, VALID_LINES[1]]),
        str(tmp_path),
    )
    assert collect_tuples(baseline.profile) == [(1, 40, 200, 100, 2)]
    assert collect_tuples(optimized.profile) == [(1, 100, 200, 40, 2)]


def test_load_time_includes_count_action(spark, tmp_path):
    prepared_df = load_prepared(
        spark, write_csv(tmp_path / "in.csv", [HEADER_LINE, *VALID_LINES])
    )
    prepared_df.count = lambda: time.sleep(0.5)
    assert (
        run_trial("slow", lambda: nullcontext(prepared_df), str(tmp_path)).load_time_s
        >= 0.5
    )

"""Test streaming jobs with out-of-order readings and restarts after worst-case interruptions."""

import random

import pyarrow.parquet as pq
import pytest

from helioframe import jobs
from helioframe.sources.tables import stream_feed, table_path
from helioframe.streaming import messages, sessions, totals, windows
from helioframe.streaming.landing import maintain_silver
from helioframe.streaming.sinks import run_available_now
from tests.support import (
    HEADER_LINE,
    make_bronze_lines,
    assert_matches_spec,
    assert_same_rows,
    to_datetime,
    csv_line,
    reading,
    write_csv,
    write_table,
    write_tables,
)

TABLES = {
    "stream_monthly_profile": totals.profile_table,
    "stream_humidity_correlations": totals.correlation_table,
    "stream_deduplicate_readings": messages.message_table,
    "stream_station_latest": messages.latest_table,
    "stream_site_windows": windows.window_table,
    "stream_sunshine_sessions": sessions.session_table,
}


@pytest.fixture(scope="module")
def scattered_dir(odd_dir, tmp_path_factory):
    """Randomly split the edge-case feed into three files so duplicates and adjacent readings span micro-batches."""
    output_dir = tmp_path_factory.mktemp("scattered")
    rows = pq.read_table(table_path(odd_dir, "solar_readings")).to_pylist()
    random.Random(1).shuffle(rows)
    for part in range(3):
        write_table(
            f"{table_path(output_dir, 'solar_readings')}/{part}.parquet",
            "solar_readings",
            rows[part::3],
        )
    return str(output_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes readings to a new landing file and resumes a stream from its checkpoint."""
    landing_dir = tmp_path / "landing"

    def ingest_batch(build_stream, table, rows):
        write_table(
            landing_dir / f"{rows[0]['reading_id']}.parquet", "solar_readings", rows
        )
        run_available_now(build_stream(stream_feed(spark, str(landing_dir)), table))
        return table.read()

    return ingest_batch


def test_late_reading_merges_sessions_across_month_boundary(spark, deliver, tmp_path):
    table = sessions.session_table(spark, str(tmp_path / "sessions"))
    start = to_datetime("2018-06-30 23:00")
    end = to_datetime("2018-07-01 01:00")
    assert (
        deliver(
            sessions.maintain_sessions, table, [reading(start), reading(end)]
        ).count()
        == 2
    )
    assert (
        deliver(
            sessions.maintain_sessions, table, [reading("2018-07-01 00:00", dni=119)]
        ).count()
        == 2
    )

    merged_df = deliver(
        sessions.maintain_sessions,
        table,
        [reading("2018-07-01 00:00", dni=130, ghi=900)],
    )
    assert_same_rows(
        sessions.compute_session_means(merged_df), [(1, start, end, 3, 310, 900)]
    )
    table.consolidate()
    assert list(table.latest().periods) == ["2018-07-01"]
    assert_same_rows(table.read(), merged_df)


def test_late_reading_extends_session_ending_in_later_month(spark, deliver, tmp_path):
    table = sessions.session_table(spark, str(tmp_path / "sessions"))
    session_rows = [
        reading(f"2018-{day} {hour:02}:00")
        for day in ("06-29", "06-30", "07-01")
        for hour in range(24)
    ]
    deliver(
        sessions.maintain_sessions, table, [*session_rows, reading("2018-09-01 12:00")]
    )
    september_parts = table.latest().periods["2018-09-01"]

    extended_df = deliver(
        sessions.maintain_sessions, table, [reading("2018-06-28 23:00")]
    )
    expected = [
        (to_datetime("2018-06-28 23:00"), 73),
        (to_datetime("2018-09-01 12:00"), 1),
    ]
    assert_same_rows(extended_df.select("session_start", "rows"), expected)
    assert table.latest().periods["2018-09-01"] == september_parts


def test_restarted_landing_stream_ingests_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    silver_path = str(tmp_path / "silver")
    lines = [
        HEADER_LINE,
        csv_line("2018-06-01 12:00"),
        csv_line("2018-06-01 12:30", ghi=-1),
    ]
    for subdir in ("file_id=1", "file_id=5000000000", "unnumbered"):
        write_csv(landing_dir / subdir / "export.csv", lines)
        run_available_now(maintain_silver(spark, str(landing_dir), silver_path))
    assert_same_rows(
        spark.read.parquet(silver_path).select("file_id", "ghi"),
        [(1, 300), (5_000_000_000, 300), (None, 300)],
    )


def test_landing_job_runs_multiple_micro_batches_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    jobs.stream_bronze_to_silver(spark, odd_dir, path=str(tmp_path))
    rerun_df = jobs.stream_bronze_to_silver(spark, odd_dir, path=str(tmp_path))
    assert_matches_spec(rerun_df, "stream_bronze_to_silver", odd_dir)
    assert (
        len(list((tmp_path / "silver" / "_checkpoint" / "commits").glob("[0-9]"))) == 3
    )


def test_landing_job_rerun_ingests_newly_archived_file(spark, tmp_path):
    lines = []
    for file_id in (7, 3):
        lines += make_bronze_lines(file_id, [HEADER_LINE, csv_line("2018-06-01 12:00")])
        data_dir = write_tables(tmp_path / str(file_id), bronze_lines=lines)
        silver_df = jobs.stream_bronze_to_silver(
            spark, data_dir, path=str(tmp_path / "ingest")
        )
        # Simulate partial output from a run interrupted while writing to the landing directory.
        write_csv(
            tmp_path / "ingest" / "landing" / "2" / "half.csv",
            [HEADER_LINE, csv_line("2018-06-01 12:00")],
        )
    assert_same_rows(silver_df.select("file_id"), [(3,), (7,)])

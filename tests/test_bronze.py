"""Tests for CSV ingestion and cleaning. The malformed lines used here are synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from helioframe import build_silver, jobs, load_prepared, prepare
from helioframe.functions.cells import parse_cell, split_cells
from helioframe.functions.clock import (
    build_timestamp,
    from_minute_number,
    is_valid_datetime,
    to_minute_number,
)
from helioframe.operators.prepare import normalize_columns
from helioframe.schema import CALENDAR_DDL, PREPARED_COLUMNS
from helioframe.sources.archive import read_lines, filter_record_lines
from helioframe.sources.bronze import read_csv_by_header, read_typed_csv
from helioframe.sources.tables import create_small_dataframe
from tests.support import (
    HEADER_LINE,
    make_bronze_lines,
    assert_matches_spec,
    assert_same_rows,
    to_datetime,
    csv_line,
    make_bronze_file,
    physical_plan,
    collect_tuples,
    write_csv,
    write_tables,
)

NOON = "2018-06-01 12:00"


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a1 ,"\\µ', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_small_dataframe(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        cells
        for (cells,) in collect_tuples(lines_df.select(split_cells(F.col("line"))))
    ] == records


def test_parse_cell_accepts_only_standard_numeric_formats(spark):
    cells = [
        "".join(chars)
        for length in range(5)
        for chars in product("17+-.eE fd", repeat=length)
    ]
    cells += [
        "NaN",
        "Inf",
        "-Inf",
        "inf",
        "Infinity",
        "0x1p3",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e999",
    ]

    def parse_int(cell):
        return (
            int(cell)
            if re.fullmatch(r"[+-]?\d+", cell) and -(2**31) <= int(cell) < 2**31
            else None
        )

    def parse_double(cell):
        return (
            float(cell)
            if re.fullmatch(
                r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf", cell
            )
            else None
        )

    parsed_df = create_small_dataframe(
        spark, [(cell,) for cell in cells], "cell string"
    ).select(
        "cell",
        parse_cell(F.col("cell"), IntegerType()).alias("whole"),
        parse_cell(F.col("cell"), DoubleType()),
    )
    assert_same_rows(
        parsed_df,
        [(cell, parse_int(cell), parse_double(cell)) for cell in cells],
        ordered=True,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_functions_follow_gregorian_calendar(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    years = [None, -1, 0, 1, 1900, 2000, 2018, 2020, 9999, 10_000, 2**31 - 1]
    calendar_rows = list(
        product(
            years,
            range(14),
            [0, 1, 25, 28, 29, 30, 31, 32],
            [-1, 2, 23, 24],
            [None, 30, 60],
        )
    )

    def build_expected_row(fields):
        try:
            return True, datetime(*fields), datetime(*fields)
        except (TypeError, ValueError):
            return False, None, None

    result = create_small_dataframe(spark, calendar_rows, CALENDAR_DDL).select(
        is_valid_datetime().eqNullSafe(True),
        build_timestamp(),
        from_minute_number(to_minute_number(build_timestamp())),
    )
    assert collect_tuples(result) == [
        build_expected_row(fields) for fields in calendar_rows
    ]


def test_known_columns_are_normalized_and_others_pass_through(spark):
    column_names = [
        "\ufeffYear",
        "Wind Speed",
        "Dew_Point",
        "Operator Note",
        "Unnamed: 18",
        "_c18",
    ]
    raw_df = spark.range(1).select(*(F.lit(1).alias(name) for name in column_names))
    assert normalize_columns(raw_df).columns == [
        "year",
        "wind_speed",
        "dew_point",
        "Operator Note",
    ]


@pytest.mark.parametrize(
    ("header", "line_end"),
    [
        (HEADER_LINE, "\n"),
        ("\ufeff" + HEADER_LINE + "Unnamed: 18", "\r\n"),
        (HEADER_LINE.replace(" ", "_"), "\n"),
    ],
    ids=["plain", "byte order mark and named filler", "underscores"],
)
def test_all_readers_agree_on_file_matching_declared_schema(
    spark, tmp_path, header, line_end
):
    lines = [
        header,
        csv_line("2018-03-25 02:30", ghi=0.5),
        "",
        csv_line(NOON, ghi="ERR"),
        csv_line(NOON, pressure="?"),
    ]
    path = write_csv(tmp_path / "with space.csv", lines, line_end)

    typed_df = load_prepared(spark, path)
    assert typed_df.columns == list(PREPARED_COLUMNS)
    expected = [
        (to_datetime("2018-03-25 02:30"), 0.5, 1000),
        (to_datetime(NOON), 300, None),
    ]
    assert collect_tuples(typed_df.select("timestamp", "ghi", "pressure")) == expected
    for reader in (
        read_csv_by_header,
        partial(read_csv_by_header, keep_unknown=True),
        load_prepared,
    ):
        actual_df = prepare(reader(spark, path))
        assert actual_df.dtypes == typed_df.dtypes
        assert_same_rows(actual_df, typed_df)


def test_each_file_uses_its_own_header_across_input_splits(spark, settings, tmp_path):
    lines = [HEADER_LINE, *(csv_line(NOON, ghi=ghi) for ghi in range(500))]
    write_csv(tmp_path / "in" / "plain.csv", lines)
    write_csv(
        tmp_path / "in" / "nested" / "reversed.csv",
        [",".join(reversed(line.split(","))) for line in lines],
    )
    settings({"spark.sql.files.maxPartitionBytes": "4096"})

    silver_df = build_silver(
        spark, f"{tmp_path}/in", f"{tmp_path}/silver", use_schema=False
    )
    assert_same_rows(
        silver_df.select("ghi", "dhi"), [(float(ghi), 100.0) for ghi in range(500)] * 2
    )


def test_read_typed_csv_accepts_custom_schema(spark, tmp_path):
    path = write_csv(
        tmp_path / "other.csv", ["a,b,c", "north,2018-06-01,1.5,cut", ",never"]
    )
    schema = StructType.fromDDL("mast string, day date, `pm2.5` float")
    assert collect_tuples(read_typed_csv(spark, path, schema)) == [
        ("north", to_datetime(NOON).date(), 1.5),
        (None, None, None),
    ]


def test_build_silver_respects_save_mode(spark, tmp_path):
    bronze_path = write_csv(tmp_path / "in.csv", [HEADER_LINE, csv_line(NOON)])
    silver_path = str(tmp_path / "silver")
    modes = ["error", "append", "ignore", "overwrite", "overwrite"]
    assert [
        build_silver(spark, bronze_path, silver_path, mode).count() for mode in modes
    ] == [1, 2, 2, 1, 1]
    with pytest.raises(AnalysisException, match="already exists"):
        build_silver(spark, bronze_path, silver_path, "error")


def test_quarantine_is_idempotent_and_row_counts_reconcile(spark, odd_dir, tmp_path):
    output_paths = {
        "quarantine": str(tmp_path / "quarantine"),
        "silver": str(tmp_path / "silver"),
    }
    jobs.bronze_quarantine(spark, odd_dir, **output_paths)
    rejected_df = jobs.bronze_quarantine(spark, odd_dir, **output_paths)

    silver_df = spark.read.parquet(output_paths["silver"])
    assert_matches_spec(silver_df, "bronze_to_silver", odd_dir)
    assert (
        rejected_df.count() + silver_df.count()
        == filter_record_lines(read_lines(spark, odd_dir)).count()
    )


def test_handles_unbalanced_quotes_control_characters_and_oversized_lines(
    spark, tmp_path
):
    cell_overrides = [
        {"temperature": invalid_value} for invalid_value in ('"7', '"', "7\r", "\x007")
    ]
    cell_overrides += [
        {"filler": filler}
        for filler in ("a\rb", "end\r", "x," * 600_000, '"y,z",' * 600_000)
    ]
    lines = [
        csv_line(NOON, ghi=ghi, **cells) for ghi, cells in enumerate(cell_overrides)
    ] + ["\x00" + csv_line(NOON), "\t"]
    data_dir = write_tables(
        tmp_path,
        bronze_lines=make_bronze_lines(1, [HEADER_LINE, *lines]),
        bronze_files=[make_bronze_file(1, 1, NOON)],
    )
    expected = [(ghi, None, None) for ghi in range(4)]
    expected += [
        (4, 15, "a\rb"),
        (5, 15, "end\r"),
        (6, 15, "x"),
        (7, 15, "y,z"),
        (300, 15, None),
        (None, None, None),
    ]
    assert_same_rows(
        jobs.csv_typed_scan(spark, data_dir).select("ghi", "temperature", "filler"),
        expected,
    )

    assert collect_tuples(
        jobs.bronze_file_audit(spark, data_dir).select("data_lines", "kept_rows")
    ) == [(10, 8)]
    assert jobs.bronze_quarantine(spark, data_dir).count() == 2
    assert jobs.bronze_to_silver(spark, data_dir).count() == 8
    crlf_path = write_csv(tmp_path / "returns.csv", [HEADER_LINE, *lines], "\r\n")
    assert [
        load_prepared(spark, crlf_path, use_schema=use_schema).count()
        for use_schema in (True, False)
    ] == [8, 8]


def test_wide_header_does_not_inflate_physical_plan(spark, tmp_path):
    write_csv(tmp_path / "plain.csv", [HEADER_LINE, csv_line(NOON)])
    baseline_plan = physical_plan(read_csv_by_header(spark, str(tmp_path)))
    write_csv(
        tmp_path / "wide.csv",
        ["," * 2_000 + line for line in (HEADER_LINE, csv_line(NOON, ghi=7))],
    )
    df = read_csv_by_header(spark, str(tmp_path))
    assert len(physical_plan(df)) < 1.1 * len(baseline_plan)
    assert_same_rows(df.select("ghi"), [(300,), (7,)])


def test_schema_evolution_keeps_unknown_columns_and_widens_types(spark, tmp_path):
    first_lines = [
        HEADER_LINE + "PM2.5,Mast No,Timestamp,a`b",
        csv_line(NOON, filler="3,4,5,"),
    ]
    second_lines = [
        HEADER_LINE + "pm2.5,timestamp",
        csv_line(NOON, ghi=-1, filler="0.5,noon"),
    ]
    lines = (
        make_bronze_lines(1, first_lines)
        + make_bronze_lines(2, second_lines)
        + make_bronze_lines(3, [HEADER_LINE[:-1], csv_line(NOON)])
    )
    evolved_df = jobs.silver_schema_evolution(
        spark, write_tables(tmp_path, bronze_lines=lines)
    )
    expected = [
        (1, "pm2.5", "double", 3, None),
        (1, "mast_no", "int", 4, None),
        (1, "timestamp", "string", None, "5"),
    ]
    expected += [(1, "a`b", "string", None, None), (3, None, None, None, None)]
    assert_same_rows(evolved_df.drop("timestamp", "ghi"), expected)

    single_file_df = load_prepared(
        spark, write_csv(tmp_path / "first.csv", first_lines), keep_unknown=True
    )
    assert dict(single_file_df.dtypes[18:22]) == {
        "a`b": "string",
        "mast_no": "int",
        "pm2.5": "int",
        "timestamp in file": "int",
    }

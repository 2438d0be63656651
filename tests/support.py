"""Helpers for building small input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from helioframe.schema import CALENDAR_COLUMNS, HEADERS, MEASURE_COLUMNS
from helioframe.sources import folders
from helioframe.sources.tables import TABLE_SCHEMAS, table_path
from helioframe.specs import load_sql_spec

HEADER_LINE = ",".join(HEADERS) + ","

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_MEASURE_VALUES = dict(
    zip(MEASURE_COLUMNS, (15, 90, 800, 490, 5, 100, 400, 300, 50, 60, 0.2, 1000, 2))
)
_reading_ids = count(1)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


@contextmanager
def stop_at_commit(commit_number, after=False):
    """Raise ``SimulatedCrash`` just before or after the given commit, counting from 1 within the context."""
    original_publish = folders.publish_text
    commit_counter = count(1)

    def publish_or_crash(*args):
        should_crash = next(commit_counter) == commit_number
        if after or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash

    with patch.object(folders, "publish_text", publish_or_crash):
        yield


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def reading(observed_at, **overrides):
    """Build a feed row that defaults to a new ID, fair-weather values and no ingestion delay."""
    observed_at = to_datetime(observed_at)
    calendar_fields = {
        f"obs_{part}": getattr(observed_at, part) for part in CALENDAR_COLUMNS
    }
    metadata = {
        "reading_id": next(_reading_ids),
        "site_id": 1,
        "station_id": 1,
        "received_at": observed_at,
    }
    row = metadata | calendar_fields | _DEFAULT_MEASURE_VALUES | overrides
    return row | {"received_at": to_datetime(row["received_at"])}


def csv_line(observed_at, **cells):
    """Build the CSV line for a fair-weather reading, with ``cells`` overriding the defaults."""
    values = (
        {part: getattr(to_datetime(observed_at), part) for part in CALENDAR_COLUMNS}
        | _DEFAULT_MEASURE_VALUES
        | {"filler": ""}
        | cells
    )
    return ",".join("" if value is None else str(value) for value in values.values())


def make_bronze_lines(file_id, lines, first_line=1):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, first_line)
    ]


def make_bronze_file(file_id, station_id, received_at):
    return {
        "file_id": file_id,
        "station_id": station_id,
        "file_name": "export.csv",
        "received_at": to_datetime(received_at),
    }


def write_table(path, table_name, rows):
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables and return their directory. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            table_path(data_dir, table_name), table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_csv(path, lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def run_spec(spec_name, data_dir):
    """Run a SQL spec in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE TABLE {table} AS FROM read_parquet(?)",
                [table_path(data_dir, table)],
            )
        return conn.sql(load_sql_spec(spec_name)).to_arrow_table()


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that DataFrames, Arrow tables or lists of tuples match, with a tolerance for float summation order."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(result_df, spec_name, data_dir, ordered=False):
    actual = result_df.toArrow()
    expected = run_spec(spec_name, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, ordered)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_cache_empty(spark):
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row):
    def null_safe_key(value):
        if value is None or value != value:
            return (value is None, value != value)
        return (False, False, round(value, 6) if isinstance(value, float) else value)

    return [null_safe_key(value) for value in row]

"""Clean and validate raw readings.

A reading is valid if its calendar fields form a valid timestamp and its three irradiance values are non-null
and non-negative. Other measures are not validated, missing values are not imputed, and duplicates are kept.
Every step is a row-level transformation that supports both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from helioframe.functions.cells import parse_cell
from helioframe.functions.clock import build_timestamp, is_valid_datetime
from helioframe.functions.numeric import all_of, any_of, at_least
from helioframe.schema import (
    BYTE_ORDER_MARK,
    CALENDAR_COLUMNS,
    COLUMN_TYPES,
    PLACEHOLDER_HEADER,
    HEADERS,
    IRRADIANCE_COLUMNS,
    column_of,
)

REJECTION_REASONS = (
    "missing_time",
    "impossible_time",
    "missing_irradiance",
    "negative_irradiance",
)

# Spark's default name for the placeholder column when its header is empty.
_UNNAMED_FILLER_COLUMN = f"_c{len(HEADERS)}"


def prepare(raw_df: DataFrame) -> DataFrame:
    """Normalize, cast and validate raw readings from any reader. This operation is idempotent."""
    return filter_valid_readings(cast_to_schema(normalize_columns(raw_df)))


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename known columns to their schema names and drop the placeholder column. Other columns pass through."""
    names = [name.replace(BYTE_ORDER_MARK, "") for name in raw_df.columns]
    renamed = raw_df.toDF(
        *(
            column_of(name) if column_of(name) in COLUMN_TYPES else name
            for name in names
        )
    )
    return renamed.drop(PLACEHOLDER_HEADER, _UNNAMED_FILLER_COLUMN)


def cast_to_schema(df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types, since one malformed value makes Spark infer a string column."""
    casts = {}
    for name, expected_type in COLUMN_TYPES.items():
        actual_type = df.schema[name].dataType if name in df.columns else expected_type
        if isinstance(actual_type, StringType):
            casts[name] = parse_cell(F.col(name), expected_type)
        elif actual_type != expected_type:
            casts[name] = F.col(name).try_cast(expected_type)
    return df.withColumns(casts)


def filter_valid_readings(df: DataFrame) -> DataFrame:
    """Drop invalid readings and add a ``timestamp`` column."""
    return df.where(is_valid()).withColumn("timestamp", build_timestamp())


def is_valid() -> Column:
    """Check that a row has a valid datetime and valid irradiance values."""
    return is_valid_datetime() & has_valid_irradiance()


def has_valid_irradiance() -> Column:
    """Check that GHI, DNI and DHI are all non-null and non-negative. NaN passes this check."""
    return all_of(at_least(name, 0) for name in IRRADIANCE_COLUMNS)


def rejection_reason() -> Column:
    """Return the first matching ``REJECTION_REASONS`` entry, or null if ``filter_valid_readings`` keeps the row."""
    missing_time, impossible_time, missing_irradiance, negative_irradiance = (
        REJECTION_REASONS
    )
    return (
        F.when(any_of(map(F.isnull, CALENDAR_COLUMNS)), missing_time)
        .when(~is_valid_datetime(), impossible_time)
        .when(any_of(map(F.isnull, IRRADIANCE_COLUMNS)), missing_irradiance)
        .when(~has_valid_irradiance(), negative_irradiance)
    )

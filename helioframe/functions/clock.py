"""Date and time expressions in station local time.

Stations do not observe daylight saving time (DST), so all timestamps here stay in ``timestamp_ntz``. Spark's
``date_trunc`` and ``timestampdiff`` are avoided because they convert through the session time zone and shift
timestamps that fall in a DST gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
MINUTES_PER_DAY = MINUTES_PER_HOUR * HOURS_PER_DAY

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Plain comparisons cannot fail in ANSI mode, push down to Parquet scans, and let most jobs skip building a timestamp.
_IS_VALID_DATETIME_SQL = """
    year >= 1 AND year <= 9999 AND month >= 1 AND month <= 12
    AND hour >= 0 AND hour <= 23 AND minute >= 0 AND minute <= 59
    AND day >= 1 AND day <= CASE
        WHEN month IN (4, 6, 9, 11) THEN 30
        WHEN month <> 2 THEN 31
        WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
        ELSE 28
    END
"""
_TIMESTAMP_SQL = "CAST(make_date(year, month, day) AS TIMESTAMP_NTZ) + CAST(hour * 60 + minute AS INTERVAL MINUTE)"


def is_valid_datetime() -> Column:
    """Return whether the five calendar columns form a valid datetime in years 1-9999. Never true if any is null."""
    return F.expr(_IS_VALID_DATETIME_SQL)


def build_timestamp() -> Column:
    """Build a timestamp from the five calendar columns, or return null if the datetime is invalid."""
    return F.when(is_valid_datetime(), F.expr(_TIMESTAMP_SQL))


def to_minute_number(timestamp: Column) -> Column:
    """Return whole minutes since the start of year 1, so durations can be computed by subtraction."""
    return (timestamp - F.expr(_ORIGIN)).cast("interval minute").cast("bigint")


def hour_number(timestamp: Column) -> Column:
    """Return whole hours since the start of year 1."""
    return (timestamp - F.expr(_ORIGIN)).cast("interval hour").cast("bigint")


def from_minute_number(minutes: Column) -> Column:
    """Convert minutes since the start of year 1 to a timestamp."""
    return F.expr(_ORIGIN) + minutes.cast("interval minute")


def from_hour_number(hours: Column) -> Column:
    """Convert hours since the start of year 1 to a timestamp."""
    return F.expr(_ORIGIN) + hours.cast("interval hour")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")

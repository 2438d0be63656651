"""Deduplicate feed messages and apply corrections.

A redelivered message is an exact duplicate row. A correction is a new message for a station and minute that
already has a reading. Each operator reduces its input map-side before the shuffle, so even a heavily duplicated
message contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.operators.ranks import top_per_group

ARRIVAL_ORDER = ("received_at", "reading_id")


def deduplicate_messages(readings: DataFrame) -> DataFrame:
    """Deduplicate messages by ``reading_id``. Corrections are separate messages and are kept."""
    return readings.dropDuplicates(["reading_id"])


def current_versions(readings: DataFrame, period_cols: Sequence[str] = ()) -> DataFrame:
    """Return the most recently received prepared reading for each station and minute.

    ``period_cols`` names columns derived from the timestamp, such as the date. They do not change the result, but
    avoid a shuffle when the input is already partitioned by station and period.
    """
    return get_latest_per_group(
        readings, ["timestamp", "station_id", *period_cols], ARRIVAL_ORDER
    )


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group according to ``order_cols``, keeping all columns."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")

"""Replay historical data as batches ordered by arrival time."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def received_before(cutoff: datetime | str) -> Column:
    """Return a predicate for rows received before ``cutoff``, according to the receiver's clock."""
    return F.col("received_at") < F.lit(str(cutoff)).cast("timestamp_ntz")


def split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the rows into batches covering equal ``received_at`` intervals, earliest first."""
    earliest, latest = df.agg(F.min("received_at"), F.max("received_at")).first()
    if earliest is None:
        return [df]
    bounds = [
        received_before(earliest + (latest - earliest) * index / num_batches)
        for index in range(1, num_batches)
    ]
    return [
        df.where(~start & end)
        for start, end in pairwise([F.lit(False), *bounds, F.lit(True)])
    ]

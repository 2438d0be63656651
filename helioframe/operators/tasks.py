"""Partition sizing by row count.

Spark sizes scan and shuffle partitions by compressed bytes. Readings compress so well that one partition can hold
millions of rows, which is too many for a step that keeps its entire partition in memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Hash-partition up to ``size`` rows so that partitions hold at most ``ROWS_PER_TASK`` rows on average.

    Rows with equal ``keys`` go to the same partition, so the keys should have high cardinality. A downstream
    window or aggregation whose keys include them needs no further shuffle.
    """
    num_partitions = max(
        math.ceil(size / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def repartition_if_oversized(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``repartition_by_row_count`` if any partition exceeds ``ROWS_PER_TASK`` rows.

    Otherwise, partitioning and row order are preserved. The input is counted, so it should be materialized or
    cheap to compute.
    """
    total_rows, max_partition_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return (
        repartition_by_row_count(rows, keys, total_rows)
        if total_rows and max_partition_rows > ROWS_PER_TASK
        else rows
    )

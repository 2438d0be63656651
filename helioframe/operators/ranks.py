"""Exact order statistics for groups of any size.

A window over a group, like Spark's ``percentile``, shuffles the whole group to a single task. These operators
instead build a histogram with one row per group and distinct value, range-partition it, and sum the partitions
in parallel. Keys and values must be non-null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.operators.reuse import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Only the top rows of each partition reach the final ranking, so group size does not matter. Spark applies this
    optimization itself up to ``windowGroupLimitThreshold``; larger limits require an extra shuffle.
    """

    def filter_top_rows(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.where(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_rows(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return filter_top_rows(df, *keys)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` sums for each column in ``sum_cols``.

    The running sum includes the current row. ``order_col`` must be unique within each group.
    """
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    # Build one offset row per group and partition, holding the sums of preceding partitions and the group totals.
    # Its sort key is null, so it sorts first.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = partition_sums.select(
        *keys,
        "_slice",
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
    )

    # Repartition by ID so each range gets its own task; hash collisions would put several ranges in one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_offsets = partitioned.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById(num_partitions, "_slice")
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first(order_col)
    )
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_offsets.select(
        *df.columns,
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in sum_cols
        ),
        *(
            F.max(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in sum_cols
        ),
    ).where(F.isnotnull(order_col))


def cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    *aggregates: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with ``rows``, ``running_rows`` and ``total_rows`` counts.

    Additional ``aggregates`` are computed over the rows with that value. If ``weight`` is given, each row is
    counted ``weight`` times.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = df.groupBy(*keys, value.alias("value")).agg(
        frequency.alias("rows"), *aggregates
    )
    return running_totals(histogram, keys, "value", ["rows"])


def quantile(probability: float) -> Column:
    """Return an aggregate expression that computes a quantile from a group's ``cumulative_histogram``.

    The quantile is the value at position ``probability * (n - 1)``, linearly interpolated between adjacent values.
    """
    position = probability * (F.col("total_rows") - 1)
    lower = F.min(F.when(F.col("running_rows") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_rows") > F.ceil(position), F.col("value")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Return one ``quantile`` expression per entry, aliased to the entry's key."""
    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def mean_rank() -> Column:
    """Return the 1-based rank of a value in a ``cumulative_histogram``, averaged over ties."""
    return F.col("running_rows") - (F.col("rows") - 1) / 2

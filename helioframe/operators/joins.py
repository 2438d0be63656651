"""Joins that handle data skew, where a single key accounts for a large fraction of the rows."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.operators.reuse import materialize

MAX_BROADCAST_ROWS = 500_000
HOT_KEYS = 2_000
HOT_GROUP_ROWS = 1_000
NUM_SALTS = 1_024

_SAMPLE_FRACTION = 0.05

AggregateSpec = Mapping[str, tuple[Callable[[Column], Column], Column]]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` table that has one row per join key.

    The lookup is counted, so it should be materialized or cheap to compute. A small lookup is broadcast in full.
    For a large one, only the ``HOT_KEYS`` most frequent keys are broadcast; the remaining keys are shuffled, and
    none of them can account for more than ``1 / HOT_KEYS`` of the rows. ``weight`` optionally names a lookup
    column of key frequencies, which avoids counting ``rows`` per key.
    """
    keys = list(keys)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), keys, how)

    ranked_keys = (
        lookup.orderBy(F.desc(weight))
        if weight
        else rows.groupBy(*keys).count().orderBy(F.desc("count"))
    )
    hot_keys = F.broadcast(materialize(ranked_keys.limit(HOT_KEYS).select(*keys)))
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "left_semi"))
    broadcast_joined = rows.join(hot_keys, keys, "left_semi").join(
        hot_lookup, keys, how
    )
    shuffle_joined = rows.join(hot_keys, keys, "left_anti").join(lookup, keys, how)
    return broadcast_joined.unionByName(shuffle_joined)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *steps: AggregateSpec, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a large group into a single task.

    Each step maps output column names to an aggregate function (``sum``, ``min`` or ``max``) and its input, which
    may reference columns from earlier steps. Non-skewed groups use a single window. Hot keys are detected by
    sampling, aggregated separately, and salted for that window using ``spread_by``, which should have high
    cardinality within each group. The keys must be non-null, and ``rows`` should be materialized or cheap to compute.
    """
    keys = list(keys)
    sample_counts = (
        rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    hot_counts = (
        sample_counts.where(F.col("count") > HOT_GROUP_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(HOT_KEYS)
    )
    hot_keys_arrow = hot_counts.select(*keys).toArrow()
    if not len(hot_keys_arrow):
        window = Window.partitionBy(*keys)
        for step in steps:
            rows = rows.withColumns(
                {
                    name: agg_fn(value).over(window)
                    for name, (agg_fn, value) in step.items()
                }
            )
        return rows

    hot_keys = rows.sparkSession.createDataFrame(
        hot_keys_arrow, rows.select(*keys).schema
    ).withColumn("_is_hot", F.lit(True))
    is_hot = F.col("_is_hot")
    salted = rows.join(F.broadcast(hot_keys), keys, "left").select(
        *rows.columns,
        is_hot,
        F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))).alias("_salt"),
    )
    hot_rows = salted.where(is_hot)
    salted_window = Window.partitionBy(*keys, "_salt")
    for step in steps:
        aggregates = {name: agg_fn(value) for name, (agg_fn, value) in step.items()}
        agg_struct = F.struct(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        hot_aggregates = F.broadcast(
            materialize(hot_rows.groupBy(*keys).agg(agg_struct.alias("_whole")))
        )
        hot_rows = hot_rows.join(hot_aggregates, keys).select(
            *hot_rows.columns, "_whole.*"
        )
        agg_columns = (
            F.when(is_hot, F.col("_whole")[name])
            .otherwise(agg_expr.over(salted_window))
            .alias(name)
            for name, agg_expr in aggregates.items()
        )
        salted = salted.join(hot_aggregates, keys, "left").select(
            *salted.columns, *agg_columns
        )
    return salted.drop("_is_hot", "_salt")

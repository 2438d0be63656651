"""Test skew-handling operators against naive reference implementations, configured to force hot key splitting."""

import math
import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helioframe.functions.statistics import pair_moments
from helioframe.operators import joins, series
from helioframe.operators.correlation import correlate, correlate_by, correlate_pooled
from helioframe.operators.pairwise import correlate_all
from helioframe.operators.ranks import (
    cumulative_histogram,
    quantiles,
    running_totals,
    top_per_group,
)
from helioframe.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, physical_plan, collect_tuples


@pytest.fixture
def many_tasks(settings):
    """Disable AQE and automatic broadcast joins so small test partitions are not coalesced or broadcast."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def short_blocks(monkeypatch):
    monkeypatch.setattr(series, "BLOCK_LENGTH", 10)


def max_partition_size(df):
    return max(
        count
        for _, count in collect_tuples(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    )


def random_positions(seed):
    rng = random.Random(seed)
    return {
        key: sorted(rng.sample(range(-150, 150), size))
        for key, size in enumerate((1, 8, 40, 200))
    }


def test_running_totals_distribute_hot_key_across_partitions(spark, many_tasks):
    groups = {"hot": range(3000), "small": range(5), "single": range(1)}
    rows = [
        (key, order, order * 7 % 11)
        for key, orders in groups.items()
        for order in orders
    ]
    result = running_totals(
        create_small_dataframe(spark, rows, "key string, order int, amount int"),
        ["key"],
        "order",
        ["amount"],
    )

    expected = []
    for key in groups:
        group_rows = [row for row in rows if row[0] == key]
        sums = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    assert_same_rows(result, expected)
    assert max_partition_size(result) < 600


def test_quantiles_are_exact(spark, many_tasks):
    rng = random.Random(2)
    groups = {
        size: [round(rng.gauss(0, 5), size % 3) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 999, 2000)
    }
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "median": 0.5,
        "high": 0.937,
        "most": 1.0,
    }
    df = create_small_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )

    result = (
        cumulative_histogram(df, ["key"], F.col("x"))
        .groupBy("key")
        .agg(*quantiles(probabilities))
    )
    assert_same_rows(
        result,
        [
            (key, *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize(("back", "ahead"), [(3, 0), (0, 4), (25, 10)])
def test_bounded_windows_span_block_boundaries(spark, short_blocks, back, ahead):
    positions = random_positions(3)
    rows = [
        (key, position)
        for key, key_positions in positions.items()
        for position in key_positions
    ]
    result = series.with_bounded_window_columns(
        create_small_dataframe(spark, rows, "key int, position int"),
        ["key"],
        "position",
        lambda window: {
            "near": F.sum("position").over(window.rangeBetween(-back, ahead))
        },
        back=back,
        ahead=ahead,
    )
    expected = [
        (key, current, sum(p for p in positions[key] if -back <= p - current <= ahead))
        for key, current in rows
    ]
    assert_same_rows(result, expected)


def test_finds_gaps_within_blocks_and_across_empty_blocks(spark, short_blocks):
    positions = random_positions(4)
    max_steps = {0: 1, 1: 12, 3: 1}
    rows = [
        (key, position)
        for key, key_positions in positions.items()
        for position in key_positions
    ] * 2
    limits_df = create_small_dataframe(
        spark, max_steps.items(), "key int, max_step int"
    )
    result = series.find_gaps(
        create_small_dataframe(spark, rows, "key int, position int"),
        ["key"],
        "position",
        limits_df,
    )

    steps = [
        (key, *step, limit)
        for key, limit in max_steps.items()
        for step in pairwise(positions[key])
    ]
    assert_same_rows(result, [step for step in steps if step[2] - step[1] > step[3]])


@pytest.mark.parametrize(
    ("max_pause", "min_length"), [(0, 0), (1, 0), (1, 4), (4, 0), (25, 0)]
)
def test_merge_intervals_matches_sequential_merge(
    spark, short_blocks, max_pause, min_length
):
    rng = random.Random(max_pause)
    starts = [
        (key, rng.randrange(-400, 400)) for key in range(40) for _ in range(key * 3)
    ]
    rows = [
        (key, start, start + rng.choice([0, 0, 0, 1, 3, 10, 35]), 1, rng.random())
        for key, start in starts
    ]

    expected = []
    for key, start, end, count, peak in sorted(rows):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_pause:
            _, start, last_end, last_count, last_peak = expected.pop()
            end = max(end, last_end)
            count = count + last_count
            peak = max(peak, last_peak)
        expected.append((key, start, end, count, peak))

    intervals_df = create_small_dataframe(
        spark, rows, "key int, start int, end int, count int, peak double"
    )
    merged_df = series.merge_intervals(
        intervals_df, ["key"], max_pause, {"count": F.sum, "peak": F.max}, min_length
    )
    assert_same_rows(
        merged_df, [row for row in expected if row[2] - row[1] >= min_length]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_avoids_skew_when_lookup_is_too_large_to_broadcast(
    spark, many_tasks, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    keys = [0] * 2000 + [-1] * 1000 + [*range(1, 1000), None]
    random.Random(5).shuffle(keys)
    df = create_small_dataframe(spark, [(key,) for key in keys], "key int").repartition(
        8
    )
    lookup_df = create_small_dataframe(
        spark, [(key, key * 2) for key in range(900)], "key int, value int"
    )

    result = joins.join_lookup(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in physical_plan(result)
    assert_same_rows(result, df.join(lookup_df, "key", how))
    assert max_partition_size(result) < 1000


def test_group_aggregates_avoid_skew_on_hot_key(spark, many_tasks):
    rows = [(0 if row_id < 2000 else row_id // 2, row_id) for row_id in range(2100)]
    aggregates = {"size": (F.sum, F.lit(1)), "highest": (F.max, F.col("id"))}
    result = joins.with_group_aggregates(
        create_small_dataframe(spark, rows, "key int, id int"),
        ["key"],
        aggregates,
        spread_by="id",
    )
    assert_same_rows(
        result,
        [
            (key, row_id, *((2, key * 2 + 1) if key else (2000, 1999)))
            for key, row_id in rows
        ],
    )
    assert max_partition_size(result) < 500


def test_hot_key_aggregates_can_reference_earlier_aggregates(spark):
    df = create_small_dataframe(
        spark,
        [(int(row_id >= 3000), row_id) for row_id in range(3003)],
        "key int, id int",
    )
    steps = {"highest": (F.max, F.col("id"))}, {
        "lower": (F.sum, (F.col("id") < F.col("highest")).cast("int"))
    }
    result = joins.with_group_aggregates(df, ["key"], *steps, spread_by="id")
    assert_same_rows(
        result.groupBy("key", "highest", "lower").count(),
        [(0, 2999, 2999, 3000), (1, 3002, 2, 3)],
    )


def test_top_per_group_prefilters_each_partition_for_large_limits(spark, many_tasks):
    df = spark.range(20_000, numPartitions=4).withColumn(
        "key", (F.col("id") < 5).cast("int")
    )
    result = top_per_group(df, ["key"], [F.desc("id")], 1_500, "place")
    expected = [(20_000 - rank, 0, rank) for rank in range(1, 1_501)]
    assert_same_rows(result, expected + [(5 - rank, 1, rank) for rank in range(1, 6)])
    assert "_task" in physical_plan(result)


def test_correlation_operators_return_null_exactly_when_undefined(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(6)
    columns = {
        "x": [None if i < 20 else float(i) for i in range(1001)],
        "constant": [0.87] * 1001,
        "constant_beside_x": [5.0 if i < 20 else 0.87 for i in range(1001)],
        "offset": [1e6 + i + rng.gauss(0, 300) for i in range(1001)],
        "holes": [None if i % 3 else rng.gauss(-i, 100) for i in range(1001)],
        "nan_beside_null": [math.nan if i == 4 else rng.random() for i in range(1001)],
        "infinite": [math.inf if i == 501 else rng.random() for i in range(1001)],
        "single": [1.0 if i == 30 else None for i in range(1001)],
        "absent": [None] * 1001,
    }

    def expected_count_and_corr(x_col, y_col):
        pairs_pdf = pd.DataFrame(
            [pair for pair in zip(columns[x_col], columns[y_col]) if None not in pair],
            dtype=float,
        )
        is_defined = (
            len(pairs_pdf) > 1
            and np.isfinite(pairs_pdf).all(axis=None)
            and (pairs_pdf.nunique() > 1).all()
        )
        return len(pairs_pdf), pairs_pdf[0].corr(pairs_pdf[1]) if is_defined else None

    df = create_small_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    ).repartition(5)
    target, *features = columns
    assert_same_rows(
        correlate(df, target, features),
        [tuple(expected_count_and_corr(target, name)[1] for name in features)],
    )
    assert_same_rows(
        correlate_by(df, [], target, features),
        [(name, *expected_count_and_corr(target, name)) for name in features],
    )
    all_pairs = [
        (*pair, *expected_count_and_corr(*pair)) for pair in combinations(columns, 2)
    ]
    assert_same_rows(correlate_all(df, list(columns)), all_pairs)


def test_pooled_correlation_matches_row_level_correlation(spark):
    rng = np.random.default_rng(5)
    group = rng.integers(0, 7, 300)
    target = group + rng.normal(size=300)
    features = {
        "far_from_zero": 1e6 + target + rng.normal(size=300),
        "steady_within_groups": group * 0.1,
        "missing_in_a_group": np.where(group == 3, None, rng.normal(size=300) - target),
        "constant": np.full(300, 0.1),
        "with_nan": np.append(target[:-1], math.nan),
        "with_infinity": np.append(target[:-1], math.inf),
        "absent": np.full(300, None),
    }
    schema = "part long, " + ", ".join(
        f"{name} double" for name in ("target", *features)
    )
    df = create_small_dataframe(
        spark,
        zip(*(values.tolist() for values in (group, target, *features.values()))),
        schema,
    )
    moments = F.array(
        *(pair_moments(F.col("target"), F.col(name)) for name in features)
    )
    pooled_df = correlate_pooled(
        df.groupBy("part").agg(moments.alias("moments")), "target", list(features)
    )
    defined_corrs = [
        pd.Series(values, dtype=float).corr(pd.Series(target))
        for values in list(features.values())[:3]
    ]
    assert_same_rows(pooled_df, [(*defined_corrs, None, None, None, None)])

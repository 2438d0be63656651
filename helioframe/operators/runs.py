"""Throughput and speedup metrics for timed runs, computed from a table with the ``run_log`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.operators.joins import with_group_aggregates

TIME_DECIMALS = 4
RATE_DECIMALS = 2


def total_time() -> Column:
    """Return a run's unrounded duration in seconds, or null if it failed before both timings were recorded."""
    return F.col("load_time_s") + F.col("processing_time_s")


def rate_per_second(amount: Column, seconds: Column) -> Column:
    """Divide ``amount`` by ``seconds``, returning 0 if the duration is zero (too short to measure)."""
    return F.when(seconds == 0, 0.0).otherwise(F.try_divide(amount, seconds))


def with_throughput(runs: DataFrame) -> DataFrame:
    """Round timings for display, and add ``total_time_s`` and ``rows_per_second`` from the unrounded values."""
    return runs.withColumns(
        {
            "load_time_s": F.round("load_time_s", TIME_DECIMALS),
            "processing_time_s": F.round("processing_time_s", TIME_DECIMALS),
            "total_time_s": F.round(total_time(), TIME_DECIMALS),
            "rows_per_second": F.round(
                rate_per_second(F.col("rows_processed"), total_time()), RATE_DECIMALS
            ),
        }
    )


def with_speedup(runs: DataFrame) -> DataFrame:
    """Add ``speedup`` to the output of ``with_throughput``: the baseline's rounded total time divided by the run's.

    Each comparison uses its latest baseline run with a non-null total time. Baseline runs have a speedup of 1.
    """
    duration = F.col("total_time_s")
    candidate = F.when(
        F.col("is_baseline") & duration.isNotNull(),
        F.struct("started_at", "run_id", duration),
    )
    with_baseline = with_group_aggregates(
        runs, ["comparison_id"], {"base": (F.max, candidate)}, spread_by="run_id"
    )
    ratio = F.round(
        rate_per_second(F.col("base.total_time_s"), duration), TIME_DECIMALS
    )
    speedup = F.when(F.col("is_baseline"), 1.0).when(F.col("base").isNotNull(), ratio)
    return with_baseline.select(*runs.columns, speedup.alias("speedup"))

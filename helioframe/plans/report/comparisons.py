"""Benchmarks of one workload (row count and monthly profile) across ingest scenarios and storage layers.

Scenarios compare ways of reading the CSV files; layers compare the CSV files with silver. A timed trial counts and
profiles in separate steps so it can be recorded in the run log. An untimed trial does both in a single pass.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.runs import with_speedup, with_throughput
from helioframe.operators.summaries import count_and_profile, shared_working_set
from helioframe.plans.ingest.csv_files import build_silver, load_prepared
from helioframe.sources.archive import (
    read_lines,
    restore_compacted_files,
    restore_records,
)
from helioframe.sources.folders import exists, generate_output_path, create_scratch_dir
from helioframe.sources.results import write_summary
from helioframe.sources.silver import read_silver
from helioframe.sources.tables import TABLE_SCHEMAS, create_small_dataframe

DataFrameOpener = Callable[[], AbstractContextManager[DataFrame]]


@dataclass(frozen=True)
class Trial:
    """Result of one workload run. ``profile`` reads the run's output table; timings are None for untimed runs."""

    variant: str
    profile: DataFrame
    started_at: datetime
    rows_processed: int
    load_time_s: float | None = None
    processing_time_s: float | None = None


def scenario_comparison(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Return the row count and monthly profile for the baseline and optimized ingest scenarios.

    The results differ only when a file's header does not match the declared schema.
    """
    bronze = restore_compacted_files(read_lines(spark, data_dir))
    trials = compare_scenarios(
        spark, bronze, results or generate_output_path(spark, "results"), timed=False
    )
    return _union_trial_profiles(trials, "scenario")


def layer_comparison(
    spark: SparkSession, data_dir: str, *, silver: str | None = None
) -> DataFrame:
    """Build silver and return the row count and monthly profile for bronze and silver, which should match."""
    bronze = restore_records(read_lines(spark, data_dir))
    silver = silver or generate_output_path(spark, "silver")
    build_silver(spark, bronze, silver)
    return _union_trial_profiles(
        compare_layers(spark, bronze, silver, timed=False), "layer"
    )


def timed_experiment_runs(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Benchmark both scenarios and both layers, append the four runs to the run log at ``log``, and return them.

    Timings exclude restoring the CSV files and building silver.
    """
    bronze = restore_compacted_files(read_lines(spark, data_dir))
    work_dir = create_scratch_dir(spark, "experiments")
    build_silver(spark, bronze, f"{work_dir}/silver")
    comparisons = [
        compare_scenarios(spark, bronze, work_dir),
        compare_layers(spark, bronze, f"{work_dir}/silver"),
    ]

    log = log or generate_output_path(spark, "run-log")
    max_id = None
    if exists(spark, log):
        existing_runs = spark.read.schema(TABLE_SCHEMAS["run_log"]).parquet(log)
        (max_id,) = existing_runs.agg(
            F.max(F.greatest("run_id", "comparison_id"))
        ).first()
    runs = build_run_log(
        spark, comparisons, first_id=0 if max_id is None else max_id + 1
    )
    runs.coalesce(1).write.parquet(log, mode="append")

    month_counts = [
        (trial.variant, trial.profile.count())
        for trials in comparisons
        for trial in trials
    ]
    month_counts_df = create_small_dataframe(
        spark, month_counts, "variant_name string, profile_months int"
    )
    speedups = with_speedup(with_throughput(runs)).select("variant_name", "speedup")
    enriched_runs = runs.join(month_counts_df, "variant_name").join(
        speedups, "variant_name"
    )
    return enriched_runs.select(
        "variant_name",
        "is_baseline",
        "rows_processed",
        "profile_months",
        "load_time_s",
        "processing_time_s",
        "speedup",
    )


def compare_scenarios(
    spark: SparkSession, bronze: str, results: str, *, timed: bool = True
) -> list[Trial]:
    """Run both scenarios, writing ``baseline_monthly`` and ``optimized_monthly`` to ``results``.

    The baseline first infers the columns from the headers. The optimized scenario reads the files once with
    the declared schema and caches nine columns for the count and the profile.
    """
    scenarios = {
        "baseline": lambda: nullcontext(load_prepared(spark, bronze, use_schema=False)),
        "optimized": lambda: shared_working_set(load_prepared(spark, bronze)),
    }
    # The optimized scenario caches its rows, so a separate count does not add a file scan.
    return [
        run_trial(name, opener, results, timed or name == "optimized")
        for name, opener in scenarios.items()
    ]


def compare_layers(
    spark: SparkSession, bronze: str, silver: str, *, timed: bool = True
) -> list[Trial]:
    """Run the workload on the CSV files (cleaned on read) and on an existing silver table."""
    layers = {
        "bronze": lambda: nullcontext(load_prepared(spark, bronze)),
        "silver": lambda: nullcontext(read_silver(spark, silver)),
    }
    profiles_dir = create_scratch_dir(spark, "layers")
    return [
        run_trial(variant, opener, profiles_dir, timed)
        for variant, opener in layers.items()
    ]


def run_trial(
    variant: str, opener: DataFrameOpener, results: str, timed: bool = True
) -> Trial:
    """Count the prepared rows from ``opener`` and write their profile as ``<variant>_monthly``.

    Load time covers loading and counting the rows. Processing time covers computing the profile.
    """
    started_at = datetime.now(UTC).replace(tzinfo=None)
    load_start = monotonic()
    with opener() as prepared:
        if timed:
            prepared.count()
        load_end = monotonic()
        row_count, profile = count_and_profile(prepared)
        timings = (load_end - load_start, monotonic() - load_end) if timed else ()
    return Trial(
        variant,
        write_summary(profile, f"{results}/{variant}_monthly"),
        started_at,
        row_count,
        *timings,
    )


def build_run_log(
    spark: SparkSession, comparisons: Sequence[Sequence[Trial]], first_id: int = 0
) -> DataFrame:
    """Convert trials to the ``run_log`` schema. The first trial of each comparison is its baseline."""
    runs = []
    for comparison_id, trials in enumerate(comparisons, first_id):
        for trial in trials:
            metadata = (
                first_id + len(runs),
                comparison_id,
                trial.variant,
                trial is trials[0],
                trial.started_at,
            )
            runs.append(
                (
                    *metadata,
                    trial.rows_processed,
                    trial.load_time_s,
                    trial.processing_time_s,
                )
            )
    return create_small_dataframe(spark, runs, TABLE_SCHEMAS["run_log"])


def _union_trial_profiles(trials: Sequence[Trial], variant_column: str) -> DataFrame:
    profiles = (
        trial.profile.select(
            F.lit(trial.variant).alias(variant_column),
            "*",
            F.lit(trial.rows_processed).cast("bigint").alias("rows_processed"),
        )
        for trial in trials
    )
    return reduce(DataFrame.union, profiles)

"""Scenario and layer metrics tables for the batch report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.runs import with_speedup, with_throughput
from helioframe.sources.tables import read_table


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timings, throughput and speedup for each logged baseline or optimized ingest run."""
    return compute_scenario_metrics(read_table(spark, data_dir, "run_log"))


def bronze_vs_silver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timings, throughput and speedup for each logged run on the bronze or silver layer."""
    return compute_layer_metrics(read_table(spark, data_dir, "run_log"))


def compute_scenario_metrics(run_log: DataFrame) -> DataFrame:
    """The table ``experiment_metrics`` of any run log."""
    return _compute_variant_metrics(
        run_log, "baseline", "optimized"
    ).withColumnsRenamed(
        {
            "variant_name": "scenario",
            "total_time_s": "total_pipeline_time_s",
            "speedup": "speedup_vs_baseline",
        }
    )


def compute_layer_metrics(run_log: DataFrame) -> DataFrame:
    """Compute the ``bronze_vs_silver_metrics`` table from the given run log."""
    return _compute_variant_metrics(run_log, "bronze", "silver").withColumnsRenamed(
        {
            "variant_name": "layer",
            "load_time_s": "load_and_count_time_s",
            "speedup": "speedup_vs_bronze",
        }
    )


def _compute_variant_metrics(run_log: DataFrame, *variants: str) -> DataFrame:
    runs = with_speedup(with_throughput(run_log))
    return runs.where(F.col("variant_name").isin(*variants)).drop(
        "is_baseline", "started_at"
    )

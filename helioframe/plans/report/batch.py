"""End-to-end batch pipeline from CSV files to the silver layer and eight result tables."""

from pyspark.sql import DataFrame, SparkSession

from helioframe.operators.concurrency import run_concurrently
from helioframe.plans.ingest.csv_files import build_silver
from helioframe.plans.report.comparisons import (
    build_run_log,
    compare_layers,
    compare_scenarios,
)
from helioframe.plans.report.studies import (
    unpivot_tables,
    write_ghi_study,
    write_humidity_study,
)
from helioframe.plans.runs.metrics import (
    compute_layer_metrics,
    compute_scenario_metrics,
)
from helioframe.sources.archive import read_lines, restore_compacted_files
from helioframe.sources.bronze import require_bronze
from helioframe.sources.folders import generate_output_path
from helioframe.sources.results import export_csv
from helioframe.sources.tables import read_table, table_path


def solar_batch_report(
    spark: SparkSession,
    data_dir: str,
    *,
    silver: str | None = None,
    results: str | None = None,
) -> DataFrame:
    """Run the batch report on the archived files and return its six analysis tables in long format."""
    require_bronze(spark, table_path(data_dir, "bronze_lines"))
    tables = run_batch_report(
        spark,
        bronze=restore_compacted_files(read_lines(spark, data_dir)),
        silver=silver or generate_output_path(spark, "silver"),
        results=results or generate_output_path(spark, "results"),
        run_log=read_table(spark, data_dir, "run_log"),
    )
    return unpivot_tables(tables)


def run_batch_report(
    spark: SparkSession,
    bronze: str,
    silver: str,
    results: str,
    run_log: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build ``silver`` from the CSV files at ``bronze`` and write the comparisons and studies to ``results``.

    The two metrics tables are computed from ``run_log`` if given, otherwise from this run's trials. All outputs
    are overwritten, so an interrupted run is safe to retry. Returns the six analysis tables, read back from
    storage and keyed by name.
    """
    prepared = build_silver(spark, bronze, silver)
    scenario_trials = compare_scenarios(spark, bronze, results, timed=run_log is None)
    layer_trials = compare_layers(spark, bronze, silver, timed=run_log is None)
    if len({trial.rows_processed for trial in layer_trials}) > 1:
        raise RuntimeError(
            f"The files at {bronze} changed while the report ran; silver does not match them."
        )

    # Timed trials need exclusive use of the cluster. The remaining writes can run concurrently.
    runs = (
        build_run_log(spark, [scenario_trials, layer_trials])
        if run_log is None
        else run_log
    )
    write_tasks = [
        lambda: write_ghi_study(prepared, results),
        lambda: write_humidity_study(prepared, results),
        lambda: export_csv(
            compute_scenario_metrics(runs), f"{results}/experiment_metrics"
        ),
        lambda: export_csv(
            compute_layer_metrics(runs), f"{results}/bronze_vs_silver_metrics"
        ),
    ]
    ghi_tables, humidity_tables, *_ = run_concurrently(spark, write_tasks)
    return (
        {f"{trial.variant}_monthly": trial.profile for trial in scenario_trials}
        | ghi_tables
        | humidity_tables
    )

"""Cleaning and analysis of solar irradiance and weather readings on Spark.

This module exports the API for building the standard tables from CSV files. All jobs are in ``helioframe.jobs``.
"""

from helioframe.operators.correlation import correlate, rank_features
from helioframe.operators.prepare import prepare
from helioframe.operators.summaries import (
    conditions_by_month,
    preview,
    profile_by_month,
    shared_working_set,
    summary_by_humidity_band,
)
from helioframe.plans.ingest.csv_files import build_silver, load_prepared
from helioframe.plans.report.batch import run_batch_report
from helioframe.plans.report.comparisons import compare_layers, compare_scenarios
from helioframe.plans.report.studies import write_ghi_study, write_humidity_study
from helioframe.sources.bronze import read_csv_by_header, read_typed_csv
from helioframe.sources.folders import scratch_scope
from helioframe.sources.results import export_csv
from helioframe.sources.silver import read_silver, write_silver

__all__ = [
    "build_silver",
    "compare_layers",
    "compare_scenarios",
    "conditions_by_month",
    "correlate",
    "export_csv",
    "load_prepared",
    "prepare",
    "preview",
    "profile_by_month",
    "rank_features",
    "read_csv_by_header",
    "read_silver",
    "read_typed_csv",
    "run_batch_report",
    "scratch_scope",
    "shared_working_set",
    "summary_by_humidity_band",
    "write_ghi_study",
    "write_humidity_study",
    "write_silver",
]

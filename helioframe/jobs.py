"""Job registry. Each job is called as ``job(spark, data_dir, **options)`` and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOBS_BY_MODULE = {
    "models.anomalies": ["sensor_anomaly_scores"],
    "models.humidity": ["humidity_band_classifier", "humidity_feature_importance"],
    "models.irradiance": ["ghi_weather_model", "next_hour_ghi_forecast"],
    "models.regimes": ["weather_regime_clusters"],
    "plans.correlations.effects": ["station_month_effects"],
    "plans.correlations.humidity": [
        "humidity_anomaly_correlations",
        "humidity_rank_correlations",
        "lagged_humidity_ghi_correlation",
        "seasonal_humidity_correlations",
        "site_humidity_rankings",
    ],
    "plans.correlations.linear": [
        "humidity_linear_model",
        "robust_station_gain",
        "site_ghi_models",
    ],
    "plans.correlations.structure": [
        "correlation_matrix",
        "weather_principal_components",
    ],
    "plans.estimates.sampling": ["monthly_ghi_bootstrap", "stratified_daylight_sample"],
    "plans.estimates.sketches": [
        "approx_daylight_quantiles",
        "approx_network_coverage",
    ],
    "plans.ingest.audit": [
        "bronze_feed_reconciliation",
        "bronze_file_audit",
        "bronze_quarantine",
    ],
    "plans.ingest.csv_files": [
        "bronze_to_silver",
        "csv_typed_scan",
        "load_and_prepare_inferred",
    ],
    "plans.ingest.feed": [
        "feed_latency",
        "prepare_observations",
        "prepared_preview",
        "prepared_row_count",
        "rejection_summary",
        "working_set",
    ],
    "plans.ingest.headers": ["csv_schema_inference", "normalize_headers"],
    "plans.quality.coverage": [
        "conflicting_readings",
        "reading_gaps",
        "station_completeness",
    ],
    "plans.quality.sensors": [
        "short_gap_interpolation",
        "station_ghi_bias",
        "stuck_sensor_runs",
    ],
    "plans.quality.values": [
        "measure_profile",
        "plausibility_flags",
        "temperature_outliers",
    ],
    "plans.report.batch": ["solar_batch_report"],
    "plans.report.comparisons": [
        "layer_comparison",
        "scenario_comparison",
        "timed_experiment_runs",
    ],
    "plans.report.studies": [
        "ghi_correlations",
        "ghi_study",
        "humidity_band_summary",
        "humidity_correlations",
        "humidity_study",
        "monthly_conditions",
        "monthly_daylight_profile",
    ],
    "plans.resource.energy": [
        "daily_insolation",
        "hourly_resample",
        "insolation_exceedance",
        "low_sun_spells",
        "typical_year_months",
    ],
    "plans.resource.export": ["daylight_csv_export"],
    "plans.resource.extremes": [
        "ghi_ramp_events",
        "peak_ghi_conditions",
        "top_ghi_readings",
    ],
    "plans.resource.panels": ["panel_yield_by_tilt"],
    "plans.resource.profiles": [
        "clear_sky_summary",
        "daylight_rollup",
        "diurnal_profile",
        "humidity_band_by_month",
        "site_monthly_conditions",
        "year_over_year_ghi",
    ],
    "plans.resource.site_series": ["gold_site_irradiance"],
    "plans.runs.metrics": ["bronze_vs_silver_metrics", "experiment_metrics"],
    "plans.runs.timings": ["run_speedup", "run_throughput", "run_variant_summary"],
    "plans.silver.append": ["silver_incremental_append"],
    "plans.silver.backfill": ["silver_backfill_from_files"],
    "plans.silver.compaction": ["silver_compaction"],
    "plans.silver.corrections": ["silver_corrections_upsert"],
    "plans.silver.evolution": ["silver_schema_evolution"],
    "plans.silver.months": ["silver_month_rebuild"],
    "streaming.landing": ["stream_bronze_to_silver"],
    "streaming.messages": ["stream_deduplicate_readings", "stream_station_latest"],
    "streaming.sessions": ["stream_sunshine_sessions"],
    "streaming.totals": ["stream_humidity_correlations", "stream_monthly_profile"],
    "streaming.windows": ["stream_site_windows"],
}
_MODULES = {job: module for module, jobs in _JOBS_BY_MODULE.items() for job in jobs}

__all__ = sorted(_MODULES)


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in _MODULES:
        raise AttributeError(f"There is no job named {name!r}.")
    return getattr(import_module(f"helioframe.{_MODULES[name]}"), name)

"""Export readings for use in external tools."""

from pyspark.sql import DataFrame, SparkSession

from helioframe.functions.solar import humidity_band
from helioframe.plans.inputs import daylight_readings
from helioframe.schema import IRRADIANCE_COLUMNS
from helioframe.sources.folders import generate_output_path
from helioframe.sources.results import export_csv

_EXPORT_COLUMNS = (
    "station_id",
    "timestamp",
    *IRRADIANCE_COLUMNS,
    "temperature",
    "relative_humidity",
)


def daylight_csv_export(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export all daylight readings with their humidity band to CSV, then read back and return the export."""
    readings = daylight_readings(spark, data_dir).select(
        *_EXPORT_COLUMNS, humidity_band().alias("humidity_band")
    )
    return export_csv(readings, target or generate_output_path(spark, "export"))

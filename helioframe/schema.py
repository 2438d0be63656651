"""The schema of a station's CSV export and the normalized column names used in prepared data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Station export headers, in file order. The placeholder is the empty column created by a trailing comma.
CALENDAR_HEADERS = ("Year", "Month", "Day", "Hour", "Minute")
MEASURE_HEADERS = (
    "Temperature",
    "Clearsky DHI",
    "Clearsky DNI",
    "Clearsky GHI",
    "Dew Point",
    "DHI",
    "DNI",
    "GHI",
    "Relative Humidity",
    "Solar Zenith Angle",
    "Surface Albedo",
    "Pressure",
    "Wind Speed",
)
PLACEHOLDER_HEADER = "Unnamed: 18"

HEADERS = CALENDAR_HEADERS + MEASURE_HEADERS
BYTE_ORDER_MARK = "\ufeff"


def header_to_label(header: str) -> str:
    """Convert a header to its report label: ``Wind Speed`` becomes ``Wind_Speed``."""
    return header.replace(" ", "_")


def column_of(header: str) -> str:
    """Convert a header to its column name: ``Wind Speed`` becomes ``wind_speed``."""
    return header_to_label(header).lower()


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark accepts any special characters in it."""
    return "`" + name.replace("`", "``") + "`"


CALENDAR_COLUMNS = tuple(map(column_of, CALENDAR_HEADERS))
MEASURE_COLUMNS = tuple(map(column_of, MEASURE_HEADERS))
IRRADIANCE_COLUMNS = ("ghi", "dni", "dhi")
COLUMN_LABELS = {column_of(header): header_to_label(header) for header in HEADERS}

# Features compared with GHI in the irradiance analysis, and with humidity in the humidity analysis.
GHI_FEATURES = ("temperature", "relative_humidity", "solar_zenith_angle", "wind_speed")
HUMIDITY_FEATURES = (
    "temperature",
    "ghi",
    "dni",
    "dhi",
    "solar_zenith_angle",
    "wind_speed",
    "pressure",
    "surface_albedo",
)

RAW_SCHEMA = StructType(
    [
        *(StructField(header, IntegerType()) for header in CALENDAR_HEADERS),
        *(StructField(header, DoubleType()) for header in MEASURE_HEADERS),
        StructField(PLACEHOLDER_HEADER, StringType()),
    ]
)
COLUMN_TYPES = {column_of(header): RAW_SCHEMA[header].dataType for header in HEADERS}
PREPARED_COLUMNS = (*CALENDAR_COLUMNS, *MEASURE_COLUMNS, "timestamp")

# DDL fragments for table schemas.
CALENDAR_DDL = ", ".join(f"{name} int" for name in CALENDAR_COLUMNS)
MEASURE_DDL = ", ".join(f"{name} double" for name in MEASURE_COLUMNS)

"""Shared views of the feed used as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from helioframe.functions.solar import is_daylight
from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.versions import current_versions
from helioframe.sources.tables import read_feed


def prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid feed rows with a ``timestamp`` column, including duplicates and corrections."""
    return filter_valid_readings(read_feed(spark, data_dir))


def daylight_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared readings with a GHI above zero."""
    return prepared_readings(spark, data_dir).where(is_daylight())


def read_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received prepared reading for each station and minute."""
    return current_versions(prepared_readings(spark, data_dir))

"""The silver layer: prepared readings stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession


def write_silver(prepared: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write prepared rows as Parquet and return the path. ``mode`` is overwrite, append, ignore or error."""
    prepared.write.parquet(path, mode=mode)
    return path


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver rows as stored, without cleaning them again."""
    return spark.read.parquet(path)

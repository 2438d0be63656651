"""Export result tables as CSV for users and tools outside the cluster."""

from pyspark.sql import DataFrame

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with ``df`` as CSV files, and return the data read back from it.

    Every file has a header, and nulls are written as empty cells. Each task writes its own file, so this scales to
    large tables.
    """
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return df.sparkSession.read.options(**_CSV_OPTIONS).csv(path, schema=df.schema)


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Like ``export_csv``, but write a single file that preserves row order. Meant for tables of a few dozen rows."""
    return export_csv(summary.coalesce(1), path)

"""Evolve the silver schema as stations add columns to their exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from helioframe.operators.joins import join_lookup
from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.reuse import materialize
from helioframe.schema import PREPARED_COLUMNS, quoted
from helioframe.sources.archive import filter_header_lines, read_lines, restore_files
from helioframe.sources.bronze import CLASH_SUFFIX, column_names, read_csv_by_header
from helioframe.sources.folders import generate_output_path
from helioframe.sources.silver import read_silver, write_silver

_EXTRA_COLUMNS_TYPE = "array<struct<column_name: string, column_type: string, number_value: double, text_value: string>>"


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, *, silver: str | None = None
) -> DataFrame:
    """Overwrite silver with the CSV readings, including unknown columns, and return those columns in long format.

    The result has one row per reading and unknown column in its file. A reading from a file without unknown columns
    gets a single row with null column details.
    """
    lines = read_lines(spark, data_dir)
    records = read_csv_by_header(
        spark, restore_files(lines), keep_unknown=True, with_file_id=True
    )
    silver_df = read_silver(
        spark,
        write_silver(
            filter_valid_readings(records),
            silver or generate_output_path(spark, "silver"),
        ),
    )

    known_columns = ("file_id", *PREPARED_COLUMNS)
    extra_fields = {
        field.name.removesuffix(CLASH_SUFFIX): field
        for field in silver_df.schema
        if field.name not in known_columns
    }
    file_extra_names = F.array_intersect(
        column_names(F.col("line_text")),
        F.lit(list(extra_fields)).cast("array<string>"),
    )
    # Normalized header names contain no spaces, so this alias cannot collide with them.
    files = materialize(
        filter_header_lines(lines).select(
            "file_id", file_extra_names.alias("own names")
        )
    )
    extra_structs = F.array(
        *(
            _build_extra_column_struct(name, field)
            for name, field in extra_fields.items()
        )
    ).cast(_EXTRA_COLUMNS_TYPE)
    file_extras = F.filter(
        extra_structs, lambda extra: F.array_contains("own names", extra["column_name"])
    )
    return join_lookup(silver_df, files, ["file_id"]).select(
        "file_id", "timestamp", "ghi", F.inline_outer(file_extras)
    )


def _build_extra_column_struct(name: str, field: StructField) -> Column:
    value = F.col(quoted(field.name))
    null_value = F.lit(None)
    number_value, text_value = (
        (null_value, value) if field.dataType == StringType() else (value, null_value)
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("column_type"),
        number_value.cast("double").alias("number_value"),
        text_value.cast("string").alias("text_value"),
    )

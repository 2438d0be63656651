"""Detect schema drift in the headers and column types of the source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.cells import (
    WIDENING_TYPES,
    split_header_cells,
    is_blank,
    infer_type_index,
    split_cells,
)
from helioframe.schema import (
    BYTE_ORDER_MARK,
    PLACEHOLDER_HEADER,
    HEADERS,
    COLUMN_LABELS,
)
from helioframe.sources.archive import (
    filter_header_lines,
    read_lines,
    filter_record_lines,
)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file's header and check whether its columns can be mapped to the schema by position.

    Normalization removes the byte order mark and the placeholder column, and replaces spaces with underscores in
    known column names. Unknown names are left unchanged.
    """
    had_bom = F.col("line_text").startswith(BYTE_ORDER_MARK)
    cells = F.col("cells")

    def normalize_name(cell: Column, index: Column) -> Column:
        name = F.when(had_bom & (index == 0), _strip_bom(cell)).otherwise(cell)
        return F.when(name.isin(*HEADERS), F.translate(name, " ", "_")).otherwise(name)

    def is_data_column(name: Column, index: Column) -> Column:
        after_trailing_comma = (
            (index == len(HEADERS)) & (index == F.size(cells) - 1) & (name == "")
        )
        return (name != PLACEHOLDER_HEADER) & ~after_trailing_comma

    return (
        filter_header_lines(read_lines(spark, data_dir))
        .withColumn("cells", split_header_cells(F.col("line_text")))
        .withColumn(
            "names", F.filter(F.transform(cells, normalize_name), is_data_column)
        )
        .select(
            "file_id",
            had_bom.alias("had_bom"),
            F.array_join("names", ",").alias("column_names"),
            (F.col("names") == F.lit(list(COLUMN_LABELS.values()))).alias(
                "matches_layout"
            ),
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and narrowest type of each column in each file, to expose type drift between files.

    Scans every cell without sampling. A column is ``string`` if any cell is unparseable or all cells are empty.
    """
    lines = read_lines(spark, data_dir)
    cell = F.col("cell")

    name = F.coalesce(
        F.nullif(_strip_bom(cell), F.lit("")), F.concat(F.lit("_c"), "position")
    )
    header_columns = (
        filter_header_lines(lines)
        .where(~is_blank(F.col("line_text")))
        .select(
            "file_id",
            F.posexplode(split_header_cells(F.col("line_text"))).alias(
                "position", "cell"
            ),
        )
        .select("file_id", "position", name.alias("column_name"))
    )

    type_names = [data_type.simpleString() for data_type in WIDENING_TYPES]
    inferred_types = (
        filter_record_lines(lines)
        .select(
            "file_id",
            F.posexplode(split_cells(F.col("line_text"))).alias("position", "cell"),
        )
        .where(cell != "")
        .groupBy("file_id", "position")
        .agg(
            F.max(infer_type_index(cell)).alias("widest"),
            F.count("*").alias("filled_cells"),
        )
        .withColumn("inferred_type", F.get(F.lit(type_names), "widest"))
    )
    return (
        header_columns.join(inferred_types, ["file_id", "position"], "left")
        .select("file_id", "position", "column_name", "inferred_type", "filled_cells")
        .fillna({"inferred_type": "string", "filled_cells": 0})
    )


def _strip_bom(text: Column) -> Column:
    return F.replace(text, F.lit(BYTE_ORDER_MARK))

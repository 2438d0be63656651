"""The bronze layer: raw UTF-8 CSV files exported by the stations, each starting with a header.

Files are read as whole lines terminated by LF or CRLF, and ``split_cells`` tokenizes them exactly as it does
archived lines. Malformed lines never fail a read. A missing or unparseable cell becomes null without affecting
other cells, extra cells are dropped, and blank lines are skipped.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from helioframe.functions.cells import (
    WIDENING_TYPES,
    split_header_cells,
    infer_type_index,
    parse_cell,
    split_cells,
)
from helioframe.functions.numeric import any_of
from helioframe.operators.joins import join_lookup
from helioframe.operators.reuse import evaluate_once, materialize
from helioframe.schema import (
    BYTE_ORDER_MARK,
    CALENDAR_COLUMNS,
    COLUMN_TYPES,
    PLACEHOLDER_HEADER,
    IRRADIANCE_COLUMNS,
    RAW_SCHEMA,
    column_of,
)
from helioframe.sources import folders

# Suffix for unknown columns that collide with a column added on load. Normalized header names never contain spaces.
CLASH_SUFFIX = " in file"

# The separator and quote cannot occur within a line, so Spark's CSV reader only skips headers and blank lines.
_LINE_READ_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": "\n",
    "quote": "\n",
    "recursiveFileLookup": True,
}
_LINE_SCHEMA = "line string"
_DECLARED_INDEXES = {name: index for index, name in enumerate(COLUMN_TYPES)}


def require_bronze(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if nothing exists at ``path``."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"The bronze input is missing: {path}")


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_SCHEMA,
    *,
    with_file_id: bool = False,
) -> DataFrame:
    """Read CSV files, mapping cells to the fields of ``schema`` by position and ignoring header names.

    ``with_file_id`` adds each row's source file ID, parsed from the ``file_id=<id>`` directory in its path.
    """
    return _bind_by_position(_read_records(spark, path), schema, with_file_id)


def stream_typed_csv(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = RAW_SCHEMA,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the CSV files arriving in ``input_dir``, parsed as in ``read_typed_csv`` and with file IDs."""
    reader = spark.readStream.options(**_LINE_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _bind_by_position(
        _to_records(reader.csv(input_dir, schema=_LINE_SCHEMA)),
        schema,
        with_file_id=True,
    )


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    *,
    keep_unknown: bool = False,
    with_file_id: bool = False,
) -> DataFrame:
    """Read CSV files, mapping cells to the 18 known fields by each file's header so that layouts may differ.

    Names are normalized by ``column_names``; the first match is used, and fields missing from a header are null.
    The lookup table holds only files that deviate from the declared layout, which avoids shuffling the records.

    ``keep_unknown`` adds all other columns except the placeholder, null for files that lack them. An extra pass
    infers the narrowest type (int, double or string) that fits each column's values across all files.
    """
    records = _read_records(spark, path)
    layouts = _parse_header_layouts(_read_headers(spark, path))
    if keep_unknown:
        layouts = layouts.withColumn("unknown", _unknown_column_indexes()).where(
            _has_nonstandard_layout() | (F.size("unknown") > 0)
        )
    else:
        layouts = layouts.where(_has_nonstandard_layout())
    indexed = join_lookup(
        records,
        materialize(layouts.drop("names")),
        ["file_path"],
        "left",
        weight="file_size",
    )
    tokenized = _with_cells(indexed.fillna(_DECLARED_INDEXES))

    exprs = ({"file_id": _file_id()} if with_file_id else {}) | _parse_cells_by_index()
    for name, data_type in (
        _infer_unknown_column_types(tokenized).items() if keep_unknown else ()
    ):
        output_name = name + CLASH_SUFFIX if name in ("file_id", "timestamp") else name
        exprs[output_name] = parse_cell(
            F.get("cells", F.try_element_at("unknown", F.lit(name))), data_type
        )
    return _select_parsed(tokenized, exprs)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` into a ``cells`` array and add the 18 fields, parsed by position."""
    tokenized = _with_cells(lines)
    exprs = {
        name: parse_cell(F.get("cells", index), COLUMN_TYPES[name])
        for name, index in _DECLARED_INDEXES.items()
    }
    return _select_parsed(
        tokenized, {name: F.col(name) for name in tokenized.columns} | exprs
    )


def parse_lines_by_header(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the 18 fields, parsed using the ``headers`` row with the same ``file_id``.

    Any other columns of ``headers`` are added too, and lines without a matching header are dropped.
    """
    layouts = materialize(_parse_header_layouts(headers).drop("names"))
    tokenized = _with_cells(join_lookup(records, layouts, ["file_id"]))
    passthrough_columns = {
        name: F.col(name)
        for name in tokenized.columns
        if name not in ("line_text", "cells")
    }
    return _select_parsed(tokenized, passthrough_columns | _parse_cells_by_index())


def column_names(header: Column) -> Column:
    """Return a header's normalized names: lowercase, with underscores for spaces and ``_c<position>`` if empty."""

    def normalize_name(cell: Column, index: Column) -> Column:
        name = F.lower(F.translate(cell, f" {BYTE_ORDER_MARK}", "_"))
        return F.when(name == "", F.concat(F.lit("_c"), index)).otherwise(name)

    return F.transform(split_header_cells(header), normalize_name)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return _to_records(
        spark.read.options(**_LINE_READ_OPTIONS).csv(path, schema=_LINE_SCHEMA)
    )


def _to_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        "_metadata.file_path", _strip_trailing_cr(F.col("line")).alias("line_text")
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the first non-blank line of each file. Spark cannot stop early, so it scans the file's entire first split.

    Spark would use a sort-based aggregate to keep one string per file. Adding ``collect_set`` makes it hash-based.
    """
    is_non_blank = (F.ascii("value") > ord(" ")) | F.col("value").rlike(r"[^\x00-\x20]")
    first_split_lines = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .where((F.col("_metadata.file_block_start") == 0) & is_non_blank)
        .select("_metadata.file_path", "_metadata.file_size", "value")
    )
    return first_split_lines.groupBy("file_path").agg(
        _strip_trailing_cr(F.first("value")).alias("line_text"),
        F.collect_set("file_size")[0].alias("file_size"),
    )


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Replace ``line_text`` with its column ``names`` and the index of each known field, or -1 if it is missing."""
    parsed_headers = headers.withColumn("names", column_names(F.col("line_text"))).drop(
        "line_text"
    )
    indexes = {
        name: (F.array_position("names", name) - 1).cast("int") for name in COLUMN_TYPES
    }
    return evaluate_once(parsed_headers, ["names"]).withColumns(indexes)


def _has_nonstandard_layout() -> Column:
    return any_of(F.col(name) != index for name, index in _DECLARED_INDEXES.items())


def _unknown_column_indexes() -> Column:
    unknown_names = F.array_except(
        "names", F.lit([*COLUMN_TYPES, column_of(PLACEHOLDER_HEADER)])
    )
    indexes = F.transform(
        unknown_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    return F.map_from_arrays(unknown_names, indexes)


def _infer_unknown_column_types(tokenized: DataFrame) -> dict[str, DataType]:
    """Infer the type of each unknown column with at least one record. All-empty columns default to string."""
    cells = tokenized.select("cells", F.explode("unknown").alias("name", "index"))
    widest_type_indexes = (
        cells.groupBy("name")
        .agg(F.max(infer_type_index(F.get("cells", "index"))))
        .collect()
    )
    return {
        name: WIDENING_TYPES[-1 if index is None else index]
        for name, index in sorted(widest_type_indexes)
    }


def _with_cells(lines: DataFrame, num_cells: int | None = None) -> DataFrame:
    return evaluate_once(
        lines.withColumn("cells", split_cells(F.col("line_text"), num_cells)), ["cells"]
    )


def _parse_cells_by_index() -> dict[str, Column]:
    return {
        name: parse_cell(F.get("cells", name), data_type)
        for name, data_type in COLUMN_TYPES.items()
    }


def _file_id() -> Column:
    return F.substring_index(
        F.substring_index("file_path", "/file_id=", -1), "/", 1
    ).try_cast("bigint")


def _bind_by_position(
    records: DataFrame, schema: StructType, with_file_id: bool
) -> DataFrame:
    exprs = {
        field.name: parse_cell(F.get("cells", index), field.dataType)
        for index, field in enumerate(schema)
    }
    return _select_parsed(
        _with_cells(records, len(schema)),
        ({"file_id": _file_id()} if with_file_id else {}) | exprs,
    )


def _select_parsed(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Select the expressions. Columns used in validation are parsed once, and the rest only if used downstream."""
    validation_columns = [
        name
        for name in exprs
        if column_of(name) in CALENDAR_COLUMNS + IRRADIANCE_COLUMNS
    ]
    return evaluate_once(
        df.select(*(expr.alias(name) for name, expr in exprs.items())),
        validation_columns,
    )

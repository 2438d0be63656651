"""Read the ``bronze_lines`` archive and restore CSV files from it for backfills.

A large file is restored as several part files, each starting with the header, so that no single task has to write
all of it. Chunks of lines are hashed to numbered shards, and each shard becomes one part file. Readers see the same
records under the same header whether or not a file is split.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.cells import is_blank
from helioframe.operators.joins import join_lookup
from helioframe.operators.reuse import materialize
from helioframe.schema import BYTE_ORDER_MARK, PLACEHOLDER_HEADER, RAW_SCHEMA
from helioframe.sources.folders import create_scratch_dir
from helioframe.sources.tables import read_table

# Number of consecutive lines of a file that are always assigned to the same shard.
LINES_PER_CHUNK = 10_000

_MAX_LINES_PER_SHARD = 2_000_000
_SHARDS_PER_CORE = 4

# Spark parallelizes file listing at the first level with more than 32 directories. Triggering that at the
# shard level gives each task many per-file directories to list instead of one.
_MIN_SHARDS_FOR_LISTING = 33

# Spark's reader skips lines matching this pattern, even in the header position.
_BLANK_LINE_PATTERN = rf"\A[\x00-\x20{BYTE_ORDER_MARK}]*\z"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived lines as ``file_id``, ``line_no`` and ``line_text``."""
    return read_table(spark, data_dir, "bronze_lines")


def filter_header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each file that has one."""
    return lines.where(_is_header())


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines, excluding headers and blank lines."""
    return lines.where(~_is_header() & ~is_blank(F.col("line_text")))


def restore_files(lines: DataFrame, output_dir: str | None = None) -> str:
    """Write each archived file to ``file_id=<id>`` partitions under ``output_dir``, by default a scratch directory."""
    output_dir = output_dir or create_scratch_dir(lines.sparkSession, "bronze")
    num_shards = max(
        math.ceil(lines.count() / _MAX_LINES_PER_SHARD), _MIN_SHARDS_FOR_LISTING
    )
    records = filter_record_lines(lines).withColumn(
        "shard", _shard_id(F.lit(num_shards))
    )
    parts = (
        records.select("shard", "file_id")
        .distinct()
        .join(filter_header_lines(lines), "file_id", "left")
    )
    _write_parts(
        _with_headers(records, parts, "file_id").repartitionById(num_shards, "shard"),
        "file_id",
        output_dir,
    )
    return output_dir


def restore_compacted_files(lines: DataFrame) -> str:
    """Like ``restore_files``, but compact files with the same header into a few large ones.

    This avoids small-file overhead for jobs that do not need each record's source file.
    """
    output_dir = create_scratch_dir(lines.sparkSession, "bronze")
    total_lines = lines.count()
    lines_per_shard = _lines_per_shard(lines.sparkSession, total_lines)

    # Derive each distinct header's shard count from its files' total lines. Files without a header share hash 0.
    header_hash = F.when(_is_header(), F.xxhash64("line_text"))
    file_stats = (
        lines.groupBy("file_id")
        .agg(F.max(header_hash).alias("header"), F.count("*").alias("lines"))
        .fillna(0)
    )
    shard_counts = file_stats.groupBy("header").agg(
        F.ceil(F.sum("lines") / lines_per_shard).cast("int").alias("shards")
    )
    shard_plan = materialize(file_stats.join(shard_counts, "header").drop("lines"))

    records = join_lookup(
        filter_record_lines(lines), shard_plan, ["file_id"]
    ).withColumn("shard", _shard_id(F.col("shards")))
    parts = (
        shard_plan.groupBy("header", "shards")
        .agg(F.min("file_id").alias("file_id"))
        .join(filter_header_lines(lines), "file_id", "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    num_partitions = total_lines // lines_per_shard + 1
    _write_parts(
        _with_headers(records, parts, "header").repartition(
            num_partitions, "shard", "header"
        ),
        "header",
        output_dir,
    )
    return output_dir


def restore_records(lines: DataFrame) -> str:
    """Write all records under the declared header, for jobs that parse by position and need no source file.

    Each task writes the lines it reads, so there is no shuffle.
    """
    output_dir = create_scratch_dir(lines.sparkSession, "bronze")
    lines_per_file = _lines_per_shard(lines.sparkSession, lines.count())
    # The lower 33 bits of this ID are the row number within the partition.
    is_first_in_file = F.monotonically_increasing_id() % 2**33 % lines_per_file == 0
    header = F.when(is_first_in_file, ",".join(RAW_SCHEMA.names))
    output_lines = filter_record_lines(lines).select(
        F.concat_ws("\n", header, _escape_line(F.col("line_text")))
    )
    output_lines.write.mode("append").option("maxRecordsPerFile", lines_per_file).text(
        output_dir
    )
    return output_dir


def _lines_per_shard(spark: SparkSession, total_lines: int) -> int:
    num_shards = _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(total_lines // num_shards, LINES_PER_CHUNK), _MAX_LINES_PER_SHARD)


def _escape_line(line: Column) -> Column:
    """Escape a line so that its values survive a write/read round trip.

    A blank line gets a comma so it is not skipped. A trailing CR is doubled so it is not lost in the line ending.
    """
    return F.concat(
        line,
        F.when(line.rlike(_BLANK_LINE_PATTERN), ",")
        .when(line.endswith("\r"), "\r")
        .otherwise(""),
    )


def _is_header() -> Column:
    return F.col("line_no") == 1


def _shard_id(num_shards: Column) -> Column:
    return F.pmod(
        F.hash("file_id", F.floor(F.col("line_no") / LINES_PER_CHUNK)), num_shards
    )


def _with_headers(records: DataFrame, parts: DataFrame, group_column: str) -> DataFrame:
    """Add a header row with a null ``line_no`` for each part file. Blank or missing headers become the placeholder."""
    text = F.col("line_text")
    header = F.when(~text.rlike(_BLANK_LINE_PATTERN), text).otherwise(
        PLACEHOLDER_HEADER
    )
    headers = parts.select("shard", group_column, header.alias("line_text"))
    return records.unionByName(headers, allowMissingColumns=True).withColumn(
        "line_text", _escape_line(text)
    )


def _write_parts(lines: DataFrame, group_column: str, output_dir: str) -> None:
    """Write one file per shard and ``group_column`` value. Each file's lines must already be in one partition."""
    (
        lines.sortWithinPartitions(
            "shard",
            group_column,
            F.asc_nulls_first("file_id"),
            F.asc_nulls_first("line_no"),
        )
        .select("shard", group_column, "line_text")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy("shard", group_column)
        .text(output_dir)
    )

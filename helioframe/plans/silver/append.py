"""Incrementally append newly delivered files to silver, exactly once.

Load N writes its rows to the silver partition ``load=N`` and then commits its files to a ledger, as version N of
that table. If the job fails before that commit, the next run reuses load number N and overwrites the partition,
so no rows are lost or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.joins import join_lookup
from helioframe.operators.prepare import filter_valid_readings
from helioframe.operators.ranks import top_per_group
from helioframe.operators.reuse import scratch_tables
from helioframe.plans.silver.arrivals import split_by_arrival
from helioframe.schema import CALENDAR_DDL, MEASURE_DDL, PREPARED_COLUMNS
from helioframe.sources import folders
from helioframe.sources.archive import read_lines, filter_record_lines
from helioframe.sources.bronze import parse_lines
from helioframe.sources.silver import write_silver
from helioframe.sources.tables import read_table, create_small_dataframe
from helioframe.sources.versioned import VersionedTable

_LEDGER_SCHEMA = "file_id bigint, station_id bigint, received_at timestamp_ntz, content string, status string"
_SILVER_SCHEMA = f"file_id bigint, station_id bigint, {CALENDAR_DDL}, {MEASURE_DDL}, timestamp timestamp_ntz"


def silver_incremental_append(
    spark: SparkSession,
    data_dir: str,
    *,
    silver: str | None = None,
    ledger: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Load the delivered files over several runs, in arrival order, and return a load report per file.

    A file is ``skipped`` if its station has already sent identical content, and ``loaded`` otherwise.
    """
    silver = silver or folders.generate_output_path(spark, "silver")
    ledger_table = file_ledger(spark, ledger or f"{silver}/_ledger")
    lines = read_lines(spark, data_dir)
    for batch in split_by_arrival(read_table(spark, data_dir, "bronze_files"), runs):
        append_new_files(batch, lines, silver, ledger_table)

    file_stats = (
        read_appended(spark, silver)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("silver_rows"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    files = ledger_table.read().select("file_id", "station_id", "status")
    return files.join(file_stats, "file_id", "left").fillna({"silver_rows": 0})


def file_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ledger of processed files, with each file's content fingerprint and load status."""
    return VersionedTable(spark, path, _LEDGER_SCHEMA)


def read_appended(spark: SparkSession, silver: str) -> DataFrame:
    """Read the prepared rows of all loads, with file and station IDs. The result is empty before the first load."""
    if not folders.exists(spark, silver):
        return create_small_dataframe(spark, [], _SILVER_SCHEMA)
    return spark.read.schema(_SILVER_SCHEMA).parquet(silver).drop("load")


def append_new_files(
    files: DataFrame, lines: DataFrame, silver: str, ledger: VersionedTable
) -> int:
    """Process the ``files`` that are not yet in the ledger and return their count."""
    processed_files = ledger.read()
    with scratch_tables(files.sparkSession) as materialize:
        new_files = materialize(
            files.join(processed_files, "file_id", "left_anti").select(
                "file_id", "station_id", "received_at"
            )
        )
        new_file_count = new_files.count()
        if not new_file_count:
            return 0

        # Materialize the new lines so that fingerprinting and parsing share a single scan of the archive.
        new_lines = materialize(
            join_lookup(lines, new_files.select("file_id"), ["file_id"])
        )
        entries = materialize(
            _with_load_status(
                _with_content_fingerprint(new_files, new_lines), processed_files
            )
        )
        files_to_load = entries.where(F.col("status") == "loaded").select(
            "file_id", "station_id"
        )
        records = parse_lines(
            join_lookup(filter_record_lines(new_lines), files_to_load, ["file_id"])
        )
        prepared = filter_valid_readings(records).select(
            "file_id", "station_id", *PREPARED_COLUMNS
        )
        write_silver(prepared, f"{silver}/load={ledger.latest().version + 1}")
        ledger.append(entries)
    return new_file_count


def _with_content_fingerprint(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a fingerprint of each file's numbered lines: the line count and 120 bits of their SHA-256 digests.

    The digests are combined with XOR, so the result does not depend on row order or partitioning.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line_text"), 256)
    digest_parts = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    fingerprints = (
        lines.withColumn("digest", digest)
        .groupBy("file_id")
        .agg(
            F.concat_ws("-", F.count("*"), *map(F.bit_xor, digest_parts)).alias(
                "content"
            )
        )
    )
    return files.join(fingerprints, "file_id", "left").fillna({"content": "empty"})


def _with_load_status(new_files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Mark the first file per station and fingerprint as loaded, and duplicates within or across runs as skipped."""
    dedup_keys = ["station_id", "content"]
    earliest_files = top_per_group(
        new_files, dedup_keys, [F.asc("received_at"), F.asc("file_id")], 1, "copy"
    )
    already_loaded = processed_files.where(F.col("status") == "loaded")
    files_to_load = earliest_files.join(already_loaded, dedup_keys, "left_anti")
    statuses = files_to_load.select("file_id", F.lit("loaded").alias("status"))
    return new_files.join(statuses, "file_id", "left").fillna({"status": "skipped"})

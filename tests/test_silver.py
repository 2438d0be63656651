"""Test incremental updates to the silver layer, including idempotent reruns and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from helioframe import jobs
from helioframe.plans.inputs import prepared_readings
from helioframe.plans.silver import compaction
from helioframe.plans.silver.append import append_new_files, file_ledger, read_appended
from helioframe.plans.silver.arrivals import received_before, split_by_arrival
from helioframe.plans.silver.corrections import corrected_table, upsert_readings
from helioframe.plans.silver.months import load_all_months, rebuild_affected_months
from helioframe.sources import folders, versioned
from helioframe.sources.archive import read_lines
from helioframe.sources.tables import read_feed, read_table, create_small_dataframe
from tests.support import (
    SimulatedCrash,
    assert_matches_spec,
    assert_same_rows,
    reading,
    stop_at_commit,
    collect_tuples,
    write_tables,
)


def snapshot_data_files(directory):
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    table = corrected_table(spark, str(tmp_path))
    first_batch, second_batch, third_batch = split_by_arrival(
        read_feed(spark, odd_dir), 3
    )
    for batch in (third_batch, first_batch, second_batch, first_batch):
        upsert_readings(table, batch)
    assert_matches_spec(table.read(), "silver_corrections_upsert", odd_dir)


def test_interrupted_upsert_leaves_table_unchanged_and_completes_on_restart(
    spark, odd_dir, tmp_path
):
    table = corrected_table(spark, str(tmp_path))
    first_batch, second_batch = split_by_arrival(read_feed(spark, odd_dir), 2)
    upsert_readings(table, first_batch)
    rows_before = collect_tuples(table.read())

    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        upsert_readings(table, second_batch)
    assert_same_rows(table.read(), rows_before)

    recovered_df = jobs.silver_corrections_upsert(spark, odd_dir, silver=str(tmp_path))
    assert_matches_spec(recovered_df, "silver_corrections_upsert", odd_dir)


def test_late_reading_is_appended_and_consolidation_rewrites_only_its_partition(
    spark, tmp_path
):
    table = corrected_table(spark, str(tmp_path / "silver"))
    batches = [
        [reading("2018-01-31 12:00"), reading("2018-02-01 12:00")],
        [reading("2018-02-01 12:00", ghi=7)],
    ]
    for batch_id, rows in enumerate(batches):
        upsert_readings(
            table,
            read_feed(
                spark, write_tables(tmp_path / str(batch_id), solar_readings=rows)
            ),
        )

    assert_same_rows(
        table.read().select(F.month("timestamp"), "ghi"), [(1, 300), (2, 7)]
    )
    assert (
        table.superseded_paths() == []
        and table.scan(table.latest().periods).count() == 3
    )

    table.consolidate()
    assert_same_rows(
        table.read().select(F.month("timestamp"), "ghi"), [(1, 300), (2, 7)]
    )
    assert [Path(path).name for path in table.superseded_paths()] == [
        "period=2018-02-01"
    ] * 2


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folders.publish_text(spark, str(tmp_path), "commit", "first")
    with pytest.raises(FileExistsError):
        folders.publish_text(spark, str(tmp_path), "commit", "second")
    assert folders.list_names(spark, str(tmp_path)) == ["commit"]
    assert folders.read_text(spark, str(tmp_path / "commit")) == "first"


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={folders.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert folders.get_shared_dir(configured_spark) == "hdfs:///shared"


def test_rebuild_repairs_affected_partitions_and_leaves_others_unchanged(
    spark, odd_dir, tmp_path
):
    prepared_df = prepared_readings(spark, odd_dir)
    silver_path = str(tmp_path)
    cutoff = "2019-07-01"
    load_all_months(prepared_df.where(received_before(cutoff)), silver_path)
    unaffected_files = snapshot_data_files(tmp_path / "year=2017")

    rebuilt_months = rebuild_affected_months(prepared_df, silver_path, cutoff)
    (tmp_path / "year=2019" / "month=10" / "part-0.parquet").write_text("half written")
    assert rebuild_affected_months(prepared_df, silver_path, cutoff) == rebuilt_months

    assert (
        unaffected_files
        and snapshot_data_files(tmp_path / "year=2017") == unaffected_files
    )
    assert_same_rows(
        spark.read.parquet(silver_path).select(*prepared_df.columns), prepared_df
    )


def test_month_in_single_input_partition_is_written_by_multiple_tasks(
    spark, tmp_path, settings
):
    rows = [
        reading(f"2019-08-{day:02d} {hour:02d}:00")
        for day in range(1, 31)
        for hour in range(24)
    ]
    prepared_df = prepared_readings(spark, write_tables(tmp_path, solar_readings=rows))
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    loaded_path = str(tmp_path / "loaded")
    rebuilt_path = str(tmp_path / "rebuilt")
    load_all_months(prepared_df, loaded_path)
    rebuild_affected_months(prepared_df, rebuilt_path, "2019-07-01")

    for silver_df in map(spark.read.parquet, (loaded_path, rebuilt_path)):
        assert (
            max(
                size
                for _, size in collect_tuples(
                    silver_df.groupBy("_metadata.file_path").count()
                )
            )
            < len(rows) / 2
        )
        assert_same_rows(silver_df.select(*prepared_df.columns), prepared_df)


@pytest.mark.parametrize("runs", [1, 20])
def test_incremental_append_result_is_independent_of_run_count(spark, odd_dir, runs):
    assert_matches_spec(
        jobs.silver_incremental_append(spark, odd_dir, runs=runs),
        "silver_incremental_append",
        odd_dir,
    )


def test_incremental_append_recovers_from_crash_and_is_noop_without_new_files(
    spark, odd_dir, tmp_path
):
    silver_path = str(tmp_path / "silver")
    ledger = file_ledger(spark, str(tmp_path / "ledger"))
    files_df = read_table(spark, odd_dir, "bronze_files")
    lines_df = read_lines(spark, odd_dir)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        append_new_files(
            files_df.where(received_before("2018-04-15")), lines_df, silver_path, ledger
        )
    assert not read_appended(spark, silver_path).isEmpty() and ledger.read().isEmpty()

    recovered_df = jobs.silver_incremental_append(
        spark, odd_dir, silver=silver_path, ledger=ledger.path
    )
    assert_matches_spec(recovered_df, "silver_incremental_append", odd_dir)

    files_before = snapshot_data_files(tmp_path)
    assert append_new_files(files_df, lines_df, silver_path, ledger) == 0
    assert snapshot_data_files(tmp_path) == files_before


def test_small_appends_are_compacted_and_latest_commit_is_found_without_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FAN_IN", 2)
    table = versioned.VersionedTable(
        spark,
        str(tmp_path),
        "total bigint",
        combine=lambda df: df.agg(F.sum("total").alias("total")),
    )
    for batch_id in range(5):
        table.append(
            create_small_dataframe(spark, [(10**batch_id,)], table.schema), batch_id
        )

    monkeypatch.delattr(folders, "list_names")
    assert (table.latest().version, table.latest().batch_id) == (8, 4)
    assert [part.partition("-")[0] for part in table.latest().periods["all"]] == [
        "2",
        "0",
    ]
    assert collect_tuples(table.read()) == [(11_111,)]


def test_compaction_preserves_rows_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    table = compaction.delivery_table(spark, str(tmp_path))
    prepared_df = prepared_readings(spark, odd_dir)
    compaction.write_deliveries(table, prepared_df)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        compaction.compact_months(table, max_rows=50)
    stats_before = compaction.compact_months(table, max_rows=50)
    assert max(stats.largest for stats in stats_before.values()) > 50
    assert_same_rows(table.read(), prepared_df.select(*table.columns))

    compacted_files = snapshot_data_files(tmp_path)
    for stats in compaction.compact_months(table, max_rows=50).values():
        assert stats.largest <= 50 and stats.files <= (
            1 if stats.rows <= 50 else 2 * -(-stats.rows // 50)
        )
    assert snapshot_data_files(tmp_path) == compacted_files


def test_delivery_week_spans_monday_to_sunday(spark, empty_dir, tmp_path):
    ghi_by_arrival = {
        "2018-06-03 23:59": 0,
        "2018-06-04 00:00": 100,
        "2018-06-10 23:59": 300,
    }
    rows = [
        reading("2018-05-31 12:00", received_at=received_at, ghi=ghi)
        for received_at, ghi in ghi_by_arrival.items()
    ]
    report_df = jobs.silver_compaction(
        spark, write_tables(tmp_path, solar_readings=rows)
    )
    assert collect_tuples(report_df) == [(2018, 5, 3, 2, 200, 2, 1)]
    assert jobs.silver_compaction(spark, empty_dir).isEmpty()

"""Test that stages holding rows in memory use more partitions, rather than larger ones, as the input grows."""

import re
from unittest.mock import patch

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from helioframe import jobs
from helioframe.models import anomalies
from helioframe.operators import tasks
from tests.odd_network import generate_weather_series
from tests.support import (
    HEADER_LINE,
    make_bronze_lines,
    assert_same_rows,
    csv_line,
    make_bronze_file,
    physical_plan,
    reading,
    collect_tuples,
    write_tables,
)


def count_rows_by(df, group_col):
    return [count for _, count in collect_tuples(df.groupBy(group_col).count())]


def test_anomaly_scoring_reads_small_files_without_splitting_station_days(
    spark, tmp_path
):
    rows = generate_weather_series(1, 1, "2018-05-01", days=120, step_minutes=120)
    data_dir = write_tables(tmp_path, solar_readings=rows)
    with (
        patch.object(tasks, "ROWS_PER_TASK", 40),
        patch.object(anomalies, "surprises", wraps=anomalies.surprises) as scoring_spy,
    ):
        scores_df = jobs.sensor_anomaly_scores(spark, data_dir)

    scoring_input_df = scoring_spy.call_args.args[0].select(
        "station_id", "date", "_metadata.file_path"
    )
    assert max(count_rows_by(scoring_input_df, "file_path")) <= 120
    assert scoring_input_df.distinct().count() == scores_df.count()
    assert_same_rows(scores_df, jobs.sensor_anomaly_scores(spark, data_dir))


def test_random_forest_trains_on_same_rows_in_small_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        solar_readings=generate_weather_series(
            1, 1, "2018-05-01", days=40, step_minutes=30
        ),
    )
    with patch.object(
        RandomForestRegressor,
        "fit",
        autospec=True,
        side_effect=RandomForestRegressor.fit,
    ) as fit_spy:
        jobs.humidity_feature_importance(spark, data_dir, trees=2, depth=2)
        with patch.object(tasks, "ROWS_PER_TASK", 80):
            jobs.humidity_feature_importance(spark, data_dir, trees=2, depth=2)

    baseline_df, repartitioned_df = (
        call.args[1].drop("features") for call in fit_spy.call_args_list
    )
    assert "Exchange" not in physical_plan(baseline_df)
    assert max(count_rows_by(repartitioned_df, F.spark_partition_id())) <= 120
    assert_same_rows(repartitioned_df, baseline_df)


def test_minutes_are_reconciled_in_small_partitions_after_one_shuffle(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    timestamps = [
        f"2018-06-01 {hour:02d}:{minute:02d}"
        for hour in range(5)
        for minute in range(60)
    ]
    data_dir = write_tables(
        tmp_path,
        solar_readings=[
            *map(reading, timestamps[:200]),
            reading(timestamps[150], ghi=1),
        ],
        bronze_lines=make_bronze_lines(
            1, [HEADER_LINE, *map(csv_line, timestamps[120:])]
        ),
        bronze_files=[make_bronze_file(1, 1, "2018-06-02 00:00")],
    )
    with patch.object(tasks, "ROWS_PER_TASK", 4):
        result = jobs.bronze_feed_reconciliation(spark, data_dir)

    _, _, first_shuffle = physical_plan(result).split("Exchange hashpartitioning")
    assert "Aggregate" not in first_shuffle
    assert int(re.match(r"\(.*?, (\d+)\)", first_shuffle)[1]) >= 96
    assert collect_tuples(result) == [(1, 100, 120, 79, 1)]

"""Tests for cleanup of the shared directory after a job."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from helioframe import scratch_scope
from helioframe.operators.concurrency import run_concurrently
from helioframe.operators.reuse import materialize
from helioframe.sources.folders import generate_output_path
from tests.support import SimulatedCrash


def is_stored(df):
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    source_df = spark.range(3, numPartitions=1)
    unscoped_df = materialize(source_df)
    with pytest.raises(SimulatedCrash), scratch_scope(spark):
        with scratch_scope(spark):
            nested_df = materialize(source_df)
        scoped_df, (thread_df,) = materialize(source_df), run_concurrently(
            spark, [lambda: materialize(source_df)]
        )
        assert [is_stored(df) for df in (nested_df, scoped_df, thread_df)] == [
            False,
            True,
            True,
        ]
        output_path = generate_output_path(spark, "output")
        scoped_df.write.parquet(output_path)
        raise SimulatedCrash

    assert [
        is_stored(df)
        for df in (unscoped_df, scoped_df, thread_df, materialize(source_df))
    ] == [True, False, False, True]
    assert spark.read.parquet(output_path).count() == 3

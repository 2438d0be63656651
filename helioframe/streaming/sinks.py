"""Exactly-once streaming sinks for versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from helioframe.sources.versioned import VersionedTable


def apply_batches(
    stream_df: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` for each micro-batch not yet in the table. It must commit with the batch ID."""

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not table.holds_batch(batch_id):
            process_batch(batch_df, batch_id)

    return _create_checkpointed_writer(stream_df, table).foreachBatch(
        process_if_uncommitted
    )


def publish_aggregate(
    aggregate_df: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Overwrite the table with the current result of a streaming aggregation after each micro-batch.

    Spark keeps one state store per shuffle partition, so aggregations with few groups run best with a low
    ``spark.sql.shuffle.partitions``. Rows are partially aggregated before the shuffle regardless.
    """
    return (
        _create_checkpointed_writer(aggregate_df, table)
        .outputMode("complete")
        .foreachBatch(table.overwrite)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_checkpointed_writer(
    stream_df: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Create a writer that checkpoints under the table path, because batch IDs are specific to a checkpoint."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )

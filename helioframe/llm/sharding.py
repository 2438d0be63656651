"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Scaling from ``n``
shards to ``n + 1`` moves ``1 / (n + 1)`` of the rows, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.frames import add_group_row_numbers

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last pseudo-random jump target below ``num_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_idx, state = np.arange(len(keys)), keys
    while len(active_idx):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (
            (shards[active_idx] + 1.0) * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        ).astype(np.int64)
        in_range = next_shards < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shards[active_idx] = next_shards[in_range]
    return shards


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type to a shard from 0 to ``num_shards - 1``. Null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    # Mark the result as non-nullable so that joins don't add a null filter that would evaluate the UDF again.
    return F.coalesce(jump_hash_udf(F.xxhash64(key)), F.lit(0))


def assign_shards(
    df: DataFrame, num_shards: int, id_col: str = "doc_id", key_col: str | None = None
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's zero-based position within its shard.

    Rows with the same ``key_col`` (the id by default) share a shard. Slots are ordered by a hash of the id, so each
    shard is read in a deterministic pseudo-random order. Duplicate rows, and rows with a null id, get
    consecutive slots. Other columns pass through unchanged, and empty input produces empty output.
    """
    sharded = df.withColumn("shard", shard_for_key(key_col or id_col, num_shards))
    return add_group_row_numbers(sharded, "shard", [id_col], "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as a new Parquet dataset partitioned by shard, with one slot range per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

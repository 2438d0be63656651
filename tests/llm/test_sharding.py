from collections import Counter, defaultdict

import numpy as np

from helioframe.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.support import documents, with_clashing_columns


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_and_remaps_keys_only_to_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    for num_shards in (1, 16, 1000):
        assert jump_hash(keys[:500], num_shards).tolist() == [
            reference_jump_hash(int(key), num_shards) for key in keys[:500]
        ]
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert abs((before != after).mean() - 1 / 17) < 0.01


def test_written_shards_preserve_edge_case_rows_with_contiguous_slots(spark, tmp_path):
    ids = [None, None, 5, -(2**63), *range(300)]
    texts = [None, "", "same", "x" * 2_000_000, *["same"] * 300]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "shard", "SLOT", "slice", "before"
    )
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(ids, texts, strict=True)
    )
    assert {(row.slice, row.before, row["odd.name"]) for row in rows} == {
        ("theirs",) * 3
    }
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == [0, 1, 2, 3]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_same_key_maps_to_one_shard_and_empty_input_returns_no_rows(spark):
    rows = assign_shards(documents(spark, ["hot"] * 50), 8, key_col="text").collect()
    assert len({row.shard for row in rows}) == 1
    assert sorted(row.slot for row in rows) == list(range(50))
    assert assign_shards(documents(spark, []), 8).collect() == []

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pawledger.llm.sharding import FAN_OUT, Sharding

NUM_SHARDS = 9


def collect_shard_assignments(
    sharding: Sharding, hashes: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return ``(index, shard, salt)`` for each record, in input order."""
    batches = sharding.parcels(hashes, row_key=np.arange(len(hashes)))
    return sorted(
        (int(index), batch["shard"], batch["salt"])
        for batch in batches.to_pylist()
        for index in np.frombuffer(batch["row_key"], np.int64)
    )


@pytest.mark.parametrize(
    "hot", [(), ((0, 2),), ((4, 5),), ((8, 3),), ((7, 2), (1, 4), (3, 3))]
)
def test_assigns_each_record_once_and_salts_only_hot_shards(hot):
    hashes = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    records = collect_shard_assignments(Sharding(NUM_SHARDS, hot), hashes)
    assert [(index, shard) for index, shard, _ in records] == list(
        enumerate((hashes % NUM_SHARDS).tolist())
    )
    expected = {
        (shard, salt)
        for shard in range(NUM_SHARDS)
        for salt in range(dict(hot).get(shard, 1))
    }
    assert {(shard, salt) for _, shard, salt in records} == expected


def test_batches_stay_large_and_route_correctly_with_millions_of_shards(spark):
    sharding = Sharding(2_000_000, ((5, 3),))
    hashes = np.random.default_rng(2).integers(0, 2**64, 20_000, np.uint64)
    hashes[::3] = 5
    batches = sharding.parcels(
        hashes, row_key=np.arange(len(hashes)), odd=(hashes % 2).astype(np.uint8)
    )
    assert (
        len(batches) == 2
        and len(Sharding(1_000_000).parcels(hashes, key=hashes)) <= FAN_OUT
    )

    batches_df = spark.createDataFrame(
        batches.to_pylist(), sharding.schema("row_key", "odd")
    )
    records = sorted(
        (index, batch.shard, is_odd, batch.salt)
        for batch in sharding.delivered(batches_df).collect()
        for index, is_odd in zip(
            np.frombuffer(batch.row_key, np.int64), batch.odd, strict=True
        )
    )
    assert [record[:3] for record in records] == [
        (index, key % 2_000_000, key % 2) for index, key in enumerate(hashes)
    ]
    assert {(shard, salt) for _, shard, _, salt in records if salt} == {(5, 1), (5, 2)}


def test_salting_splits_skewed_key_into_balanced_groups(spark):
    hashes = np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64)
    hashes[::3] = 5
    loads_df = spark.createDataFrame(
        list(Counter((hashes % NUM_SHARDS).tolist()).items()), "shard long, load long"
    )
    group_sizes = Counter(
        (shard, salt)
        for _, shard, salt in collect_shard_assignments(
            Sharding(NUM_SHARDS).salted(loads_df, NUM_SHARDS), hashes
        )
    )
    assert max(group_sizes.values()) < 1.5 * len(hashes) / NUM_SHARDS

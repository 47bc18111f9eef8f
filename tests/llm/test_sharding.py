from bisect import bisect_left
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from retailtide.llm import sharding
from tests.building import values
from tests.llm.building import assert_ignores_extra_columns, make_documents_df


def keys(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def get_rows_by_shard(assigned_df):
    """Assert that each shard's slots are contiguous and return the row count per shard."""
    slots = values(assigned_df, "shard", "slot")
    counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


def test_overflow_moves_clockwise_after_primary_shard_assignment():
    plan = sharding.plan_overflow({0: 5, 1: 1}, owners=[0, 1, 0, 2], room=[2, 2, 2])
    assert plan == {0: [(0, 0, 0), (2, 1, 1), (3, 2, 0)], 1: [(0, 1, 0)]}


@pytest.mark.parametrize("slack", [0, 0.1])
def test_keys_skip_only_full_shards_and_no_shard_exceeds_capacity(spark, slack):
    assigned_df = sharding.assign_shards(
        keys(spark, 1003), 7, virtual_nodes=3, slack=slack
    )
    counts = get_rows_by_shard(assigned_df)
    capacities = sharding.compute_shard_capacities(1003, 7, slack)
    assert all(counts[shard] <= capacities[shard] for shard in range(7))
    ring_positions, owners = sharding.build_hash_ring(spark, 7, 3)
    for key_hash, shard in assigned_df.select(xxhash64("doc_id"), "shard").collect():
        probe_sequence = (
            owners[node % len(owners)]
            for node in count(bisect_left(ring_positions, key_hash))
        )
        assert all(
            counts[skipped] == capacities[skipped]
            for skipped in iter(probe_sequence.__next__, shard)
        )


def test_adding_a_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    df = keys(spark, 5000)
    baseline, repartitioned, resharded = (
        values(sharding.assign_shards(input_df, num_shards), "doc_id", "shard", "slot")
        for input_df, num_shards in ((df, 10), (df.repartition(7), 10), (df, 11))
    )
    assert repartitioned == baseline
    assert (
        sum(old[1] != new[1] for old, new in zip(baseline, resharded)) < 2 * 5000 / 11
    )


def test_shards_stay_balanced_with_skewed_and_null_keys(strained):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    assigned_df = sharding.assign_shards(
        strained.range(602).select(key.alias("doc_id")), 6
    )
    assert sorted(get_rows_by_shard(assigned_df).values()) == [100] * 4 + [101] * 2


def test_handles_few_rows_empty_input_and_colliding_columns(spark):
    docs = make_documents_df(spark, [(1, None), (2, ""), (None, "long " * 200_000)])
    assert set(get_rows_by_shard(sharding.assign_shards(docs, 40)).values()) == {1}
    assert sharding.assign_shards(make_documents_df(spark, []), 3).collect() == []
    assert_ignores_extra_columns(lambda df: sharding.assign_shards(df, 2), docs)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(keys(spark, 50), 2), str(tmp_path / "out"), 10
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(25)]

"""Sharding by consistent hashing with bounded loads (Mirrokni et al., 2018), in pure Spark SQL.

Each shard has many virtual nodes on a 64-bit hash ring, and a key maps to the first node at or
after its hash. If that node's shard is full, the key overflows clockwise to the next node whose
shard has spare capacity. No shard exceeds its capacity, and adding a shard moves few rows.

All rows in an arc (the ring segment ending at a node) follow the same probe sequence. Overflow is
therefore planned from per-arc row counts, whose number is independent of the data size, and each
row looks up its placement in the plan by its rank within its arc.
"""

from collections import defaultdict
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    floor,
    get,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from retailtide.llm.columns import unpack_row
from retailtide.llm.literals import constant_array, count_below
from retailtide.operators.ordering import with_row_number
from retailtide.sources.scratch import materialize


class Placement(NamedTuple):
    """Maps an arc's rows from rank ``first`` to consecutive slots in ``shard`` from ``slot``."""

    first: int
    shard: int
    slot: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack, shard
    row counts differ by at most one. More slack means fewer rows move when rows or shards are added.

    Assignments depend only on the keys, not on row order or partitioning. Null is treated as a
    regular key. Rows with duplicate keys each get a slot, in unspecified order, and overflow like
    any other rows. Empty input gives empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative."
        )
    node_hashes, owners = build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    hashed_df = df.select(struct("*").alias("row"), xxhash64(key).alias("point"))
    arc = count_below(col("point"), node_hashes, "bigint") % len(node_hashes)
    # Materialize so that the counts and tiebreakers stay stable across task retries.
    with_arc_df = materialize(
        hashed_df.withColumns({"arc": arc, "tie": monotonically_increasing_id()})
    )
    arc_counts = dict(with_arc_df.groupBy("arc").count().collect())
    plan = plan_overflow(
        arc_counts,
        owners,
        compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    placements = constant_array(
        [
            [placement._asdict() for placement in plan[arc]]
            for arc in range(len(node_hashes))
        ],
        "array<struct<first: bigint, shard: int, slot: bigint>>",
    )
    rank = col("position") - 1
    candidate_placements = F.filter(
        get(placements, "arc"), lambda placement: placement["first"] <= rank
    )
    assigned_df = with_row_number(with_arc_df, ["arc"], ["point", "tie"]).withColumn(
        "own", element_at(candidate_placements, -1)
    )
    slot = col("own.slot") + rank - col("own.first")
    return unpack_row(assigned_df, "row", {"shard": col("own.shard"), "slot": slot})


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``, with consecutive slots per file."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the virtual node hashes in ascending order, and the shard that owns each node."""
    shard = floor(col("id") / virtual_nodes)
    replica = col("id") % virtual_nodes
    nodes_df = spark.range(num_shards * virtual_nodes).select(
        xxhash64(shard, replica), shard
    )
    node_hashes, owners = zip(*sorted(nodes_df.collect()))
    return list(node_hashes), list(owners)


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def plan_overflow(
    arc_counts: dict[int, int], owners: list[int], room: list[int]
) -> dict[int, list[Placement]]:
    """Allocate each arc's rows to shards, within the per-shard capacities in ``room``.

    Every arc tries its own node first, then advances one node per round until its rows are placed.
    """
    plan: dict[int, list[Placement]] = defaultdict(list)
    loads = [0] * len(room)
    pending, hops = dict(sorted(arc_counts.items())), 0
    while pending:
        for arc, remaining in pending.items():
            shard = owners[(arc + hops) % len(owners)]
            if allocated := min(remaining, room[shard] - loads[shard]):
                plan[arc].append(
                    Placement(arc_counts[arc] - remaining, shard, loads[shard])
                )
                loads[shard] += allocated
                pending[arc] -= allocated
        pending, hops = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, hops + 1
    return plan

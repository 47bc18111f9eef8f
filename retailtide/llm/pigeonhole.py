"""Hamming-distance similarity join on fingerprints, using the generalized pigeonhole principle.

Split the 64 bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two fingerprints within the distance are then within the
threshold in at least one partition (Qin et al., 2018). Every such allocation is exact, so each
fingerprint uses the one with the fewest estimated candidates and avoids probing partitions where
its value is frequent. Grouping correlated bits increases the skew that this choice exploits.

Each fingerprint is stored in one cell per partition and probes the cells within its thresholds.
Skewed cells are split into tiles of bounded size. Each task verifies the candidate pairs in its
tiles and emits only the edges needed to preserve connectivity, rather than every matching pair.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from retailtide.llm import ragged
from retailtide.llm.columns import get_shuffle_partitions
from retailtide.llm.frames import Batches, value_lengths, sum_over_partitions
from retailtide.operators.components import build_star_edges
from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import materialize

TILE_ROWS = 2048

_FINGERPRINT_BITS = 64
_HISTOGRAM_BITS = 16
# Shuffling a row to a cell costs about as much as verifying this many candidates.
_PROBE_COST = 50
_CHUNK_ROWS = 1 << 20
_SIDES = ("stored", "probing")


@dataclass(frozen=True)
class BitPartitioning:
    """The bit positions of each partition, and a value histogram for each of its pieces."""

    partitions: list[list[int]]
    histograms: np.ndarray

    def neighbour_counts(self, distance: int) -> list[list[np.ndarray]]:
        """Count fingerprints at each Hamming distance up to ``distance``, per piece and value."""
        histograms = iter(self.histograms)
        return [
            [
                _count_by_distance(next(histograms), len(piece), distance)
                for piece in _split_partition(bits)
            ]
            for bits in self.partitions
        ]


def find_spanning_edges(
    fingerprints_df: DataFrame, distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``distance``.

    Each edge points from a ``fingerprint`` to a smaller ``parent``. ``fingerprints_df`` must be
    unique on ``fingerprint``.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    partitioning = fit_partitioning(fingerprints_df, distance)
    cells_df = materialize(
        fingerprints_df.repartition(
            get_shuffle_partitions(fingerprints_df), "fingerprint"
        ).mapInArrow(
            partial(_assign_cells, partitioning, distance),
            "cell bigint, fingerprint bigint, stored boolean, probing boolean",
        )
    )
    block_counts_df = cells_df.groupBy("cell").agg(
        *(ceil(count_if(side) / tile_rows).alias(f"{side}_blocks") for side in _SIDES)
    )
    skewed_cells_df = block_counts_df.filter(
        greatest("stored_blocks", "probing_blocks") > 1
    )
    joined_df = lookup_join(cells_df, skewed_cells_df, ["cell"], "left", "fingerprint")
    tiles_df = (
        joined_df.select("cell", "fingerprint", inline(_assign_tiles()))
        .repartition("cell", "row", "column")
        .groupBy("cell", "row", "column")
        .agg(*map(_collect_fingerprints, _SIDES))
        .filter((size("stored") > 0) & (size("probing") > 0))
    )
    edge_schema = "fingerprint bigint, parent bigint"
    return tiles_df.select(*_SIDES).mapInArrow(
        partial(_verify_candidates, distance), edge_schema
    )


def fit_partitioning(fingerprints_df: DataFrame, distance: int) -> BitPartitioning:
    """Partition the bits by correlation across all fingerprints and compute value histograms."""
    moments = sum_over_partitions(
        fingerprints_df,
        _count_bit_cooccurrences,
        _FINGERPRINT_BITS + 1,
        _FINGERPRINT_BITS + 1,
    )
    count = int(moments[-1, -1])
    means = moments[-1, :-1] / max(1, count)
    covariance = moments[:-1, :-1] / max(1, count) - np.outer(means, means)
    stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    partitions = group_correlated_bits(
        np.abs(covariance) / np.outer(stddevs, stddevs),
        partition_count(count, distance),
    )
    pieces = [piece for bits in partitions for piece in _split_partition(bits)]
    histograms = sum_over_partitions(
        fingerprints_df,
        partial(_compute_histograms, pieces),
        len(pieces),
        1 << _HISTOGRAM_BITS,
    )
    return BitPartitioning(partitions, histograms.astype(np.float32))


def partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniform fingerprints.

    The optimum decreases as the number of fingerprints grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        num_bits = _FINGERPRINT_BITS // num_partitions
        budgets = np.array_split(np.arange(distance + 1), num_partitions)
        num_probes = sum(
            comb(num_bits, flips) for budget in budgets for flips in range(len(budget))
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**num_bits)

    return min(
        range(2, max(2, min(distance, _FINGERPRINT_BITS)) + 1), key=estimate_cost
    )


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Build similarly sized partitions by greedily adding the most correlated unassigned bit."""
    correlation = correlation - np.diag(np.diag(correlation))
    unassigned = list(range(_FINGERPRINT_BITS))
    groups = []
    for split in np.array_split(np.arange(_FINGERPRINT_BITS), num_partitions):
        group = [
            unassigned.pop(
                int(correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < len(split):
            group.append(
                unassigned.pop(
                    int(correlation[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def optimize_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's lowest-cost threshold per partition, using dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers the thresholds from -1 to the distance.
    """
    num_partitions, num_thresholds, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            min_costs[total::-1] + partition_costs[: total + 1]
            for total in range(num_thresholds)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    budgets = np.empty((num_partitions, num_fingerprints), np.int64)
    budgets[0] = num_thresholds - 1
    for partition in range(num_partitions - 1, 0, -1):
        budgets[partition] = choices[partition - 1][
            budgets[0], np.arange(num_fingerprints)
        ]
        budgets[0] -= budgets[partition]
    return budgets - 1


def _collect_fingerprints(side: str) -> Column:
    return collect_list(when(col(side), col("fingerprint"))).alias(side)


def _assign_tiles() -> Column:
    """Replicate each stored fingerprint across a tile row, and each probe across a tile column."""
    num_rows, num_columns = (col(f"{side}_blocks") for side in _SIDES)
    assigned_row, assigned_column = (
        pmod(xxhash64("fingerprint"), greatest(num_blocks, lit(1)))
        for num_blocks in (num_rows, num_columns)
    )

    def build_tile(row: Column, column: Column) -> Column:
        return struct(
            row.alias("row"),
            column.alias("column"),
            (col("stored") & (row == assigned_row)).alias("stored"),
            (col("probing") & (column == assigned_column)).alias("probing"),
        )

    def get_block_indices(side: str, count: Column) -> Column:
        return F.slice(
            sequence(lit(0), count), 1, (count * col(side).cast("int")).cast("int")
        )

    replicated_tiles = array_union(
        transform(
            get_block_indices("stored", num_columns),
            lambda column: build_tile(assigned_row, column),
        ),
        transform(
            get_block_indices("probing", num_rows),
            lambda row: build_tile(row, assigned_column),
        ),
    )
    single_tile = struct(lit(0).alias("row"), lit(0).alias("column"), *_SIDES)
    return when(num_rows.isNull(), array(single_tile)).otherwise(replicated_tiles)


def _assign_cells(
    partitioning: BitPartitioning, distance: int, batches: Batches
) -> Batches:
    """Yield the cells that each fingerprint is stored in and the cells that it probes."""
    partitions = partitioning.partitions
    counts = partitioning.neighbour_counts(distance)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        costs = np.array(
            [
                _estimate_costs(fingerprints, bits, piece_counts)
                for bits, piece_counts in zip(partitions, counts)
            ]
        )
        for partition_id, thresholds in enumerate(optimize_thresholds(costs)):
            bits = partitions[partition_id]
            cells = partition_id << _FINGERPRINT_BITS // 2 | _extract_bits(
                fingerprints, bits
            )
            yield _build_cell_batch(cells, fingerprints, True, thresholds >= 0)
            for flips in range(1, thresholds.max() + 1):
                bit_combinations = combinations(
                    [1 << bit for bit in range(len(bits))], flips
                )
                masks = np.fromiter(map(sum, bit_combinations), np.int64)
                probe_indices = np.flatnonzero(thresholds >= flips)
                for chunk in np.array_split(
                    probe_indices, 1 + len(probe_indices) * len(masks) // _CHUNK_ROWS
                ):
                    neighbour_cells = (cells[chunk, None] ^ masks).ravel()
                    yield _build_cell_batch(
                        neighbour_cells,
                        np.repeat(fingerprints[chunk], len(masks)),
                        False,
                        True,
                    )


def _build_cell_batch(
    cells: np.ndarray,
    fingerprints: np.ndarray,
    stored: bool,
    probing: bool | np.ndarray,
) -> pa.RecordBatch:
    side_flags = [np.full(len(cells), flag) for flag in (stored, probing)]
    return pa.record_batch(
        [cells, fingerprints, *side_flags], ["cell", "fingerprint", *_SIDES]
    )


def _estimate_costs(
    fingerprints: np.ndarray, bits: list[int], counts: list[np.ndarray]
) -> np.ndarray:
    """Estimate the probe and verification cost at each threshold, assuming independent pieces."""
    candidates, *remaining = (
        piece_counts[:, _extract_bits(fingerprints, piece)]
        for piece, piece_counts in zip(_split_partition(bits), counts)
    )
    total = counts[0][0].sum()
    for other in remaining:
        convolved = [
            (candidates[flips::-1] * other[: flips + 1]).sum(axis=0)
            for flips in range(len(candidates))
        ]
        candidates = np.array(convolved) / total
    probe_counts = np.array(
        [[comb(len(bits), flips)] for flips in range(len(candidates))], np.float64
    )
    return np.vstack(
        [
            np.zeros(len(fingerprints)),
            np.cumsum(candidates + _PROBE_COST * probe_counts, axis=0),
        ]
    )


def _verify_candidates(distance: int, batches: Batches) -> Batches:
    for tiles in batches:
        stored, probing = (tiles[side].flatten().to_numpy() for side in _SIDES)
        stored_counts, probe_counts = (value_lengths(tiles[side]) for side in _SIDES)
        starts = np.repeat(ragged.lengths_to_offsets(stored_counts)[:-1], probe_counts)
        counts = np.repeat(stored_counts, probe_counts)
        for chunk in ragged.chunks(counts, _CHUNK_ROWS):
            left = np.repeat(probing[chunk], counts[chunk])
            right = stored[ragged.concat_ranges(starts[chunk], counts[chunk])]
            hamming_distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (hamming_distances > 0) & (hamming_distances <= distance)
            nodes, endpoints = np.unique(
                np.append(left[is_match], right[is_match]), return_inverse=True
            )
            edges = build_star_edges(pa.array(nodes), *np.split(endpoints, 2))
            yield from edges.rename_columns(["fingerprint", "parent"]).to_batches()


def _count_bit_cooccurrences(batches: Batches) -> np.ndarray:
    """Count how often each pair of bits is set. An extra constant bit gives the marginal counts."""
    moments = np.zeros((_FINGERPRINT_BITS + 1, _FINGERPRINT_BITS + 1))
    for batch in batches:
        bits = np.ones((len(batch), _FINGERPRINT_BITS + 1))
        bits[:, :-1] = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(_FINGERPRINT_BITS) & 1
        )
        moments += bits.T @ bits
    return moments


def _compute_histograms(pieces: list[list[int]], batches: Batches) -> np.ndarray:
    counts = np.zeros((len(pieces), 1 << _HISTOGRAM_BITS), np.int64)
    for batch in batches:
        for histogram, piece in zip(counts, pieces):
            histogram += np.bincount(
                _extract_bits(batch["fingerprint"].to_numpy(), piece),
                minlength=len(histogram),
            )
    return counts


def _count_by_distance(
    histogram: np.ndarray, num_bits: int, distance: int
) -> np.ndarray:
    """Count the fingerprints at each Hamming distance from each value.

    For each bit in turn, add the counts of the value with that bit flipped, at distance plus one.
    """
    counts = np.zeros((distance + 1, 1 << num_bits), np.float32)
    counts[0] = histogram[: 1 << num_bits]
    for bit in range(num_bits):
        halves = counts.reshape(distance + 1, -1, 2, 1 << bit)
        halves[1:] += halves[:-1, :, ::-1].copy()
    return counts


def _split_partition(bits: list[int]) -> list[list[int]]:
    """Split a partition's bits into pieces small enough for a dense histogram."""
    return [
        piece.tolist()
        for piece in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
    ]


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )

"""Approximate nearest neighbours by random-hyperplane locality-sensitive hashing (Charikar, 2002).

Two profiles at angle t fall on the same side of a random hyperplane with probability 1 - t / pi.
Each hash table uses enough hyperplanes to produce buckets of about a thousand tickers, and there
are enough tables that a similar pair is likely to collide in at least one.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, row_number

from retailtide.models.profiles import (
    BLOCK_ROWS,
    Tile,
    to_matrix,
    compare_within_groups,
)
from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import materialize

_PAIRS_SCHEMA = "ticker string, neighbour string, similarity double"
_MIN_HYPERPLANES = 3
_MIN_HASH_TABLES = 12
_TIE_DECIMALS = 12


def find_nearest_neighbours(
    profiles: DataFrame,
    top: int = 5,
    min_similarity: float = 0.75,
    recall: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``top`` neighbours per ticker, with their exact cosine similarity and rank.

    A pair at ``min_similarity`` is found with a probability of at least ``recall``.
    """
    profiles = materialize(profiles)
    num_planes, num_tables = choose_lsh_params(
        profiles.count(), min_similarity, recall, block_rows // 2
    )

    # Among identical profiles, only the first top + 1 can be selected as neighbours. The rest are
    # excluded from the search and inherit the neighbours of the last one kept.
    duplicate_rank = row_number().over(Window.partitionBy("profile").orderBy("ticker"))
    candidates = profiles.withColumn("copy", duplicate_rank).filter(
        col("copy") <= top + 1
    )
    candidates = materialize(
        candidates.withColumn("buckets", _lsh_buckets(num_planes, num_tables))
    )

    members = candidates.select(explode("buckets").alias("bucket"), "ticker", "profile")
    find_pairs = partial(_find_top_pairs, top, min_similarity)
    pairs = compare_within_groups(
        members, "bucket", find_pairs, _PAIRS_SCHEMA, block_rows
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("similarity"), "neighbour")
    neighbours = (
        pairs.groupBy("ticker", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
    )
    last_duplicates = candidates.filter(col("copy") > top)
    representatives = last_duplicates.select("profile", col("ticker").alias("stand_in"))
    return (
        neighbours
        if representatives.isEmpty()
        else _add_duplicate_neighbours(
            materialize(neighbours), profiles, representatives
        )
    )


def choose_lsh_params(
    num_profiles: int, min_similarity: float, recall: float, bucket_size: int
) -> tuple[int, int]:
    """Return the number of hyperplanes per table and of hash tables needed to reach ``recall``."""
    num_planes = max(_MIN_HYPERPLANES, (num_profiles // bucket_size).bit_length())
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** num_planes
    num_tables = math.ceil(-math.log(1 - recall) / collision_prob)
    return num_planes, max(_MIN_HASH_TABLES, num_tables)


def _lsh_buckets(num_planes: int, num_tables: int) -> Column:
    """Return a profile's bucket ID in each table: the table index, then one bit per hyperplane."""

    @arrow_udf("array<bigint>")
    def buckets(profiles: pa.Array) -> pa.Array:
        vectors = to_matrix(profiles)
        normals = np.random.default_rng(0).standard_normal(
            (num_tables, vectors.shape[1], num_planes)
        )
        bit_values = 1 << np.arange(num_planes)
        hashes = np.column_stack(
            [(vectors @ normal > 0) @ bit_values for normal in normals]
        )
        bucket_ids = (np.arange(num_tables) << num_planes) + hashes
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_tables, bucket_ids.ravel()
        )

    return buckets("profile")


def _find_top_pairs(top: int, min_similarity: float, tile: Tile) -> pa.Table:
    views = [(tile.cosines, tile.rows, tile.columns)]
    if not np.array_equal(tile.rows, tile.columns):
        views.append((tile.cosines.T, tile.columns, tile.rows))
    ticker_idx, neighbour_idx = np.hstack(
        [_top_k_per_row(*view, top, min_similarity) for view in views]
    )
    # Matrix product rounding varies by tile, so recompute the similarity deterministically.
    similarity = (
        (tile.vectors[ticker_idx] * tile.vectors[neighbour_idx]).sum(axis=1).clip(max=1)
    )
    pairs = {
        "ticker": tile.tickers.take(ticker_idx),
        "neighbour": tile.tickers.take(neighbour_idx),
        "similarity": similarity,
    }
    return pa.table(pairs).filter(similarity >= min_similarity)


def _top_k_per_row(
    cosines: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    top: int,
    min_similarity: float,
) -> np.ndarray:
    """Return ticker index pairs for each row's ``top`` matches, excluding self-matches.

    Ties are broken by column order.
    """
    tolerance = 10.0**-_TIE_DECIMALS
    is_candidate = cosines >= min_similarity - tolerance
    rows_to_prune = np.flatnonzero(is_candidate.sum(axis=1) > top + 1)
    if rows_to_prune.size:
        cutoffs = np.partition(cosines[rows_to_prune], -top - 1, axis=1)[:, [-top - 1]]
        is_candidate[rows_to_prune] = cosines[rows_to_prune] >= cutoffs - tolerance
    row_idx, col_idx = np.nonzero(is_candidate & (rows[:, None] != columns))
    order = np.lexsort((-cosines[row_idx, col_idx].round(_TIE_DECIMALS), row_idx))
    top_idx = order[np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < top]
    return np.stack([rows[row_idx[top_idx]], columns[col_idx[top_idx]]])


def _add_duplicate_neighbours(
    neighbours: DataFrame, profiles: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Copy each representative's neighbours to its duplicates that were excluded from the search."""
    duplicates = lookup_join(profiles, representatives, ["profile"], "inner", "ticker")
    duplicates = duplicates.filter(col("ticker") > col("stand_in")).select(
        "ticker", "stand_in"
    )
    lookup = neighbours.withColumnRenamed("ticker", "stand_in").join(
        representatives, "stand_in", "left_semi"
    )
    inherited = lookup_join(duplicates, lookup, ["stand_in"], "inner", "ticker")
    return neighbours.unionByName(inherited.drop("stand_in"))

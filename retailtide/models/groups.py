"""Group watchlist tickers whose retail buying is similar, directly or transitively.

Edges are stored as ``(ticker, parent)``, where the parent is the smaller ticker. Each tile emits
at most one edge per ticker, regardless of how many similar pairs it contains. The groups are the
connected components of the resulting graph.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from retailtide.models.profiles import BLOCK_ROWS, Tile, compare_within_groups
from retailtide.operators.components import connected_components, build_star_edges
from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import materialize

_EDGES_SCHEMA = "ticker string, parent string"


def find_co_buying_groups(
    profiles: DataFrame,
    members: DataFrame,
    min_similarity: float = 0.6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each watchlist ticker with a profile to a group, identified by its smallest ticker.

    Two tickers are connected if they share a list and the cosine similarity of their profiles is
    at least ``min_similarity``.
    """
    watched = materialize(
        profiles.join(members.select("ticker").distinct(), "ticker", "left_semi")
    )
    member_profiles = lookup_join(members, watched, ["ticker"], "inner", "list_name")
    deduped, duplicate_edges = _deduplicate_profiles(member_profiles)
    find_edges = partial(_find_tile_edges, min_similarity)
    edges = compare_within_groups(
        deduped, "list_name", find_edges, _EDGES_SCHEMA, block_rows
    ).union(duplicate_edges)
    components = connected_components(edges).withColumnRenamed("parent", "group_id")
    sizes = components.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = watched.join(components, "ticker", "left").select(
        "ticker", coalesce("group_id", "ticker").alias("group_id")
    )
    with_sizes = lookup_join(grouped, sizes, ["group_id"], "left", "ticker").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("ticker", "group_id", "group_size")


def _deduplicate_profiles(member_profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest ticker per list and profile, and the edges from its duplicates to it."""
    keys = ["list_name", "profile"]
    deduped = member_profiles.groupBy(*keys).agg(
        F.min("ticker").alias("parent"), count("*").alias("count")
    )
    deduped = materialize(deduped)
    duplicates = lookup_join(
        member_profiles, deduped.filter(col("count") > 1), keys, "inner", "ticker"
    )
    edges = duplicates.filter(col("ticker") != col("parent")).select("ticker", "parent")
    return deduped.withColumnRenamed("parent", "ticker"), edges


def _find_tile_edges(min_similarity: float, tile: Tile) -> pa.Table:
    row_idx, col_idx = np.nonzero(tile.cosines >= min_similarity)
    edges = build_star_edges(tile.tickers, tile.rows[row_idx], tile.columns[col_idx])
    return edges.rename_columns(["ticker", "parent"])

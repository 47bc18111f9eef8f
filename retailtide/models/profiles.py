"""Build buyer-power profiles and compare them within groups without a pairwise self-join.

Each group is split into blocks of bounded size. A tile (two blocks, or one block with itself) is
computed as a single matrix product in one task, which emits only its reduced results. This
distributes a large group across many tasks while still comparing every pair.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    signum,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from retailtide.functions.indicators import log_power
from retailtide.operators.skew import lookup_join

PROFILE_SESSIONS = 60
BLOCK_ROWS = 2048


def get_latest_dates(daily: DataFrame, count: int) -> list[datetime.date]:
    """Return the latest ``count`` dates on which any ticker has a bar, in ascending order."""
    dates = daily.select("date").distinct().orderBy(desc("date")).limit(count)
    return sorted(row.date for row in dates.collect())


def build_power_profiles(daily: DataFrame, min_values: int = 20) -> DataFrame:
    """Build each ticker's ``profile``: log buyer power on the latest market dates, 0 if missing.

    Tickers with fewer than ``min_values`` non-zero values are too sparse and are dropped.
    """
    dates = get_latest_dates(daily, PROFILE_SESSIONS)
    recent = daily.filter(
        (col("date") >= min(dates, default=None)) & (log_power() != 0)
    )
    power_maps = recent.groupBy("ticker").agg(
        map_from_entries(collect_list(struct("date", log_power()))).alias("known")
    )
    profile = transform(
        lit(dates).cast("array<date>"),
        lambda date: coalesce(try_element_at("known", date), lit(0.0)),
    )
    return power_maps.filter(size("known") >= min_values).select(
        "ticker", profile.alias("profile")
    )


def compare_within_groups(
    members: DataFrame,
    group_col: str,
    tile_fn: Callable[["Tile"], pa.Table],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``tile_fn`` to every tile of ``(group_col, ticker, profile)`` rows.

    Any two members of a group are compared in exactly one tile.
    """

    def process_tile(rows: pa.Table) -> pa.Table:
        return tile_fn(Tile.of(rows))

    num_blocks = col("blocks")
    block = col("block")
    other_block = col("other")
    block_counts = members.groupBy(group_col).agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    return (
        lookup_join(
            members, block_counts.filter(num_blocks > 1), [group_col], "left", "ticker"
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("ticker"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            least(block, other_block) * num_blocks + greatest(block, other_block),
        )
        .select(
            group_col,
            "tile",
            "ticker",
            "profile",
            signum(block - other_block).alias("side"),
        )
        .groupBy(group_col, "tile")
        .applyInArrow(process_tile, schema)
    )


def to_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)


@dataclass(frozen=True)
class Tile:
    """The cosine similarity matrix of two blocks, with their sorted tickers and unit vectors.

    ``rows`` and ``columns`` map each row and column of ``cosines`` to an index into ``tickers``.
    """

    tickers: pa.ChunkedArray
    vectors: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    cosines: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "Tile":
        members = members.sort_by("ticker")
        profiles = to_matrix(members["profile"].combine_chunks())
        vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
        side = members["side"].to_numpy()
        rows = np.flatnonzero(side <= 0)
        columns = np.flatnonzero(side >= 0)
        return cls(
            members["ticker"],
            vectors,
            rows,
            columns,
            vectors[rows] @ vectors[columns].T,
        )

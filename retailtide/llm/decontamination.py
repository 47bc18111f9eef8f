"""Benchmark decontamination of training documents using spaced seeds, in pure Spark SQL.

A document *overlaps* a benchmark item if they share a window of tokens, allowing for a few
substitutions. Exact n-gram matching fails as soon as one token changes. A spaced seed
(Ma et al., 2002) hashes only the positions selected by its mask. The masks are chosen so that some
placement avoids any allowed set of substitutions, so there are no false negatives.

Every position of every document is hashed with each mask. A fixed-size bitmap of the benchmark's
hashes prefilters the candidates. These are joined to the benchmark's seeds, and the windows around
each match are verified token by token.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from retailtide.functions.reuse import evaluate_once
from retailtide.llm.columns import unpack_row
from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Only the bitmap's non-zero words are broadcast: at most this many rows of 16 bytes.
_BITMAP_WORDS = 1 << 22
# Padding sentinels for documents and benchmark items. They never match a token or each other.
_BEYOND_DOCUMENT, _BEYOND_ITEM = "", " "


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching configuration: window length in tokens, allowed substitutions and seed masks.

    A mask hashes the tokens at its ``1`` positions. Masks that could miss an overlap are rejected.
    An item too short for any window must match exactly and in full, and must be at least as long
    as ``shortest_item`` and one of the masks. Shorter phrases occur in clean text by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "11100100011")
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not all(
            self.selected(mask) and len(mask) <= self.window for mask in self.masks
        ):
            raise ValueError("Each mask must select a token and fit into the window.")
        placements = [
            {shift + offset for offset in self.selected(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose tokens {substituted} are substituted."
                )

    @staticmethod
    def selected(mask: str) -> list[int]:
        return [offset for offset, digit in enumerate(mask) if digit == "1"]

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it, in tokens."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and ``item_id`` pair, with match statistics.

    ``windows`` counts the document's matching windows, ``first_token`` is the start of the first,
    and ``substitutions`` is the minimum across them. Tokens are the lowercased alphanumeric runs
    of the full text, so case, punctuation and whitespace are ignored. A position past either end
    of a text counts as a substitution, but an exact match of a whole short item is one window with
    no substitutions. Null and empty texts never match. Rows with the same id, including null, are
    grouped together. The result is empty if either input is empty. No other columns are read.
    """
    item_seeds = materialize(
        _build_benchmark_seeds(benchmark, item_id, item_text, seeds)
    )
    word_index = pmod(shiftright("seed", 6), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(seed & 63))")
    bitmap = item_seeds.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    candidates = _explode_seeds(docs, doc_id, text, seeds, _BEYOND_DOCUMENT).join(
        broadcast(bitmap),
        (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0),
        "semi",
    )
    candidates = materialize(
        candidates.select("seed", "id", "position", _context_tokens(seeds).alias("own"))
    )
    seed_matches = lookup_join(
        candidates, item_seeds, ["seed"], "inner", xxhash64("id", "position")
    )

    mismatches = zip_with(
        "own", "item", lambda doc_token, item_token: doc_token != item_token
    )
    compared = seed_matches.select(
        "id", "item_id", "position", "short", evaluate_once(differs=mismatches)
    )
    is_short = col("short").isNotNull()
    shifts = sequence(when(is_short, seeds.reach).otherwise(0), lit(seeds.reach))
    shifted = compared.withColumn("shift", explode(shifts))
    window = F.slice("differs", col("shift") + 1, coalesce("short", lit(seeds.window)))
    num_mismatches = size(array_remove(window, False))
    window_start = col("position") + col("shift") - seeds.reach - _context_margin(seeds)
    return (
        shifted.filter(
            num_mismatches <= when(is_short, 0).otherwise(seeds.substitutions)
        )
        .groupBy(col("id").alias("doc_id"), "item_id")
        .agg(
            count_distinct(window_start).alias("windows"),
            greatest(F.min(window_start), lit(0)).alias("first_token"),
            F.min(num_mismatches).alias("substitutions"),
        )
    )


def with_contamination(
    docs: DataFrame, overlaps: DataFrame, *, doc_id: str = "doc_id"
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``n_items`` and ``n_windows`` match counts to each row.

    Rows with the same id, including null, get the same values.
    """
    overlap_counts = overlaps.groupBy(_null_safe_key("doc_id")).agg(
        count("*").alias("n_items"), F.sum("windows").alias("n_windows")
    )
    joined = _join_by_doc_id(docs, doc_id, overlap_counts, "left")
    count_cols = {name: coalesce(name, lit(0)) for name in ("n_items", "n_windows")}
    return unpack_row(
        joined, "row", {"contaminated": col("n_items").isNotNull(), **count_cols}
    )


def remove_contaminated(
    docs: DataFrame, overlaps: DataFrame, *, doc_id: str = "doc_id"
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the columns unchanged."""
    contaminated_keys = overlaps.select(_null_safe_key("doc_id")).distinct()
    return _join_by_doc_id(docs, doc_id, contaminated_keys, "left_anti").select("row.*")


def _join_by_doc_id(
    docs: DataFrame, doc_id: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Pack each document into a ``row`` struct and join ``lookup_df`` by id, handling key skew."""
    packed = docs.select(struct("*").alias("row"), _null_safe_key(doc_id))
    return lookup_join(
        packed, materialize(lookup_df), ["key"], how, spark_partition_id()
    )


def _null_safe_key(doc_id: str) -> Column:
    """Wrap the id in a ``key`` struct so that null ids match in a join."""
    return struct(col(doc_id).alias("id")).alias("key")


def _build_benchmark_seeds(
    benchmark: DataFrame, id_col: str, text_col: str, seeds: SpacedSeeds
) -> DataFrame:
    """Return each benchmark ``seed`` with its context tokens in ``item``.

    An item too short for a window keeps only the seeds at its start, with its length in ``short``.
    """
    num_tokens = size("tokens") - 2 * _context_margin(seeds)
    short_length = when(num_tokens < seeds.window - seeds.substitutions, num_tokens)
    is_valid_start = (col("position") == _context_margin(seeds)) & (
        num_tokens >= seeds.shortest_item
    )
    seed_df = _explode_seeds(benchmark, id_col, text_col, seeds, _BEYOND_ITEM).filter(
        short_length.isNull() | is_valid_start
    )
    return seed_df.select(
        "seed",
        col("id").alias("item_id"),
        _context_tokens(seeds).alias("item"),
        short_length.alias("short"),
    ).distinct()


def _explode_seeds(
    df: DataFrame, id_col: str, text_col: str, seeds: SpacedSeeds, pad_token: str
) -> DataFrame:
    """Return one row per ``seed`` at each ``position`` of the padded ``tokens``.

    The tokens are passed by reference only within one codegen stage, so callers must slice them
    with ``_context_tokens`` before any shuffle or write.
    """
    margin = _context_margin(seeds)
    padding = array_repeat(lit(pad_token), margin)
    lowercased = lower(coalesce(col(text_col).cast("string"), lit("")))
    padded = concat(
        padding, regexp_extract_all(lowercased, lit(_TOKEN_PATTERN), 0), padding
    )
    tokens = col("tokens")
    position = col("position")
    last_position = size(tokens) - seeds.window
    positions = when(
        last_position >= seeds.reach, sequence(lit(seeds.reach), last_position)
    )
    hashes = (
        xxhash64(
            lit(mask_index),
            *(tokens[position + offset] for offset in seeds.selected(mask)),
        )
        for mask_index, mask in enumerate(seeds.masks)
    )
    return (
        df.select(col(id_col).alias("id"), padded.alias("tokens"))
        .withColumn("position", explode(positions))
        .withColumn("seed", explode(array(*hashes)))
    )


def _context_tokens(seeds: SpacedSeeds) -> Column:
    """Return the token slice covering every window that can contain the seed at ``position``."""
    return F.slice(
        "tokens", col("position") - seeds.reach + 1, seeds.reach + seeds.window
    )


def _context_margin(seeds: SpacedSeeds) -> int:
    return seeds.reach + seeds.substitutions

"""Prefix matching as a sort-merge range join, in pure Spark SQL.

In sort order, the keys that start with a given prefix form an interval, and any two such intervals
are nested or disjoint. The prefixes open at any point of a sorted sweep therefore form a stack.
Window functions maintain it: a running sum gives its depth, and level ``n`` is the last prefix
opened at depth ``n``.

The key space is range-partitioned and the ranges are swept in parallel, with each prefix replicated
to every range it overlaps. Keys are salted so that a hot key is spread across multiple ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    last,
    lit,
    monotonically_increasing_id,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from retailtide.llm.columns import sample_by_hash, get_shuffle_partitions
from retailtide.llm.literals import count_below
from retailtide.operators.skew import get_rows_per_task
from retailtide.sources.scratch import materialize

# Keys are sorted as hex strings. These sentinels sort before and after every hex digit.
_BEFORE_ANY_BYTE, _AFTER_ANY_BYTE = "!", "~"
_SAMPLED_KEYS_PER_RANGE = 20
_MAX_RANGES = 20_000


def with_prefix_stack(df: DataFrame, key: Column, prefixes_df: DataFrame) -> DataFrame:
    """Add a ``stack`` array with the ``value`` of each ``prefix`` matching the key, longest last.

    ``prefixes_df`` must be unique on ``prefix``. Keys and prefixes must not be null.
    """
    salt = F.hex(xxhash64(monotonically_increasing_id()))
    sort_key = concat(F.hex(key), lit(_BEFORE_ANY_BYTE), salt)
    # Materialize so that the salts stay stable across task retries.
    salted_df = materialize(
        df.select(struct("*").alias("row"), sort_key.alias("place"))
    )
    range_bounds = _sample_range_bounds(salted_df)

    def get_range_id(col_name: str) -> Column:
        return count_below(col(col_name), range_bounds, "string")

    intervals_df = prefixes_df.select(
        "value",
        F.hex("prefix").alias("opens"),
        concat(F.hex("prefix"), lit(_AFTER_ANY_BYTE)).alias("closes"),
    ).withColumn(
        "range", explode(sequence(get_range_id("opens"), get_range_id("closes")))
    )
    endpoints = stack(lit(2), col("opens"), lit(1), col("closes"), lit(-1))
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    endpoints_df = intervals_df.select(
        "range", "value", endpoints.alias("place", "step")
    )
    endpoints_df = materialize(
        endpoints_df.withColumn("depth", F.sum("step").over(running_window).cast("int"))
    )
    max_depth = endpoints_df.agg(F.max("depth")).first()[0] or 1

    def get_value_at_depth(depth: int) -> Column:
        pushed_value = when((col("step") == 1) & (col("depth") == depth), col("value"))
        return last(pushed_value, ignorenulls=True).over(running_window)

    levels = array(*map(get_value_at_depth, range(1, max_depth + 1)))
    depth = coalesce(last("depth", ignorenulls=True).over(running_window), lit(0))
    events_df = salted_df.withColumn("range", get_range_id("place")).unionByName(
        endpoints_df, True
    )
    with_stack_df = events_df.withColumn("stack", F.slice(levels, 1, depth))
    return with_stack_df.filter(col("step").isNull()).select("row.*", "stack")


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Sample bounds for similarly sized ranges. They affect load balancing, not the result."""
    target_ranges = max(
        4 * get_shuffle_partitions(df), df.count() // get_rows_per_task(df.sparkSession)
    )
    sample_size = min(target_ranges, _MAX_RANGES) * _SAMPLED_KEYS_PER_RANGE
    sample = sample_by_hash(df.select("place"), "place", sample_size).collect()
    return sorted(row.place for row in sample)[
        _SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE
    ]

"""Order-dependent calculations over the ticks in a session.

A single ticker's session can be too large for one task. These hot keys are detected first and
split into 200 ms slices. Ticks are unique to the microsecond, so a slice has at most 200,000 ticks,
and a session has at most 432,000 slices. Per-slice aggregates carry state across slice boundaries.
All other sessions are left unsplit and need one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    try_subtract,
    when,
    xxhash64,
)

from retailtide.functions.aggregates import last_non_null
from retailtide.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    timestamp_from_day_seconds,
    second_of_day,
    interval_since_midnight,
    truncate_time,
)
from retailtide.functions.indicators import queue_side
from retailtide.functions.numbers import safe_ratio
from retailtide.operators.group_flow import MARKET_BASKET
from retailtide.operators.sessions import with_date
from retailtide.operators.skew import find_hot_keys, lookup_join, with_task_counts
from retailtide.schemas import BAR_KEY

_SLICE_KEY = (*BAR_KEY, "_slice")
_SLICES_PER_SECOND = 5
_UNSPLIT_SLICE_ID = -1
_AS_OF_BUCKET_SECONDS = 5 * SECONDS_PER_MINUTE


def with_previous_values(ticks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``previous_<column>``, the last non-null value before each tick in its session."""

    def lag_non_null(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(name, ignorenulls=True).over(preceding_window)

    ticks = with_date(ticks)
    hot_keys = find_hot_keys(ticks, BAR_KEY)
    if hot_keys is None:
        return ticks.withColumns(
            {f"previous_{name}": lag_non_null(name, BAR_KEY, "ts") for name in columns}
        )

    sliced = _with_time_slice(ticks, hot_keys)
    end_values = sliced.filter(col("_slice") != _UNSPLIT_SLICE_ID).groupBy(*_SLICE_KEY)
    end_values = end_values.agg(*(last_non_null(name).alias(name) for name in columns))
    carry_forward = struct(
        *(lag_non_null(name, BAR_KEY, "_slice").alias(name) for name in columns)
    )
    initial_values = end_values.select(*_SLICE_KEY, carry_forward.alias("_carried"))
    previous_cols = {
        f"previous_{name}": coalesce(
            lag_non_null(name, _SLICE_KEY, "ts"), col("_carried")[name]
        )
        for name in columns
    }
    joined = sliced.join(initial_values, list(_SLICE_KEY), "left")
    return joined.withColumns(previous_cols).drop("_slice", "_carried")


def tick_increments(ticks: DataFrame) -> DataFrame:
    """Compute volume and net retail inflow deltas between polls from cumulative session totals."""

    def delta(total_col: str) -> Column:
        previous_total = coalesce(f"previous_{total_col}", lit(0))
        return try_subtract(col(total_col).cast("bigint"), previous_total)

    return with_previous_values(ticks, ["ts", "volume", "i_entered_money"]).select(
        "ticker",
        "ts",
        "previous_ts",
        delta("volume").alias("volume_added"),
        delta("i_entered_money").alias("money_added"),
    )


def find_queue_episodes(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Find runs of consecutive ticks at a daily price limit, and when each run was broken."""
    priced_ticks = with_date(ticks.filter(isnotnull("last_price")))
    limits = daily.select(*BAR_KEY, "up_level", "down_level")
    runs = lookup_join(priced_ticks, limits, BAR_KEY, "inner", "ts").select(
        *BAR_KEY,
        "ts",
        col("ts").alias("end_ts"),
        queue_side(col("last_price")).alias("side"),
        lit(1).alias("ticks"),
        lit(None).cast("timestamp_ntz").alias("broken_ts"),
    )
    hot_keys = find_hot_keys(priced_ticks, BAR_KEY)
    if hot_keys is None:
        runs = _merge_runs(runs, BAR_KEY)
    else:
        # Repartition explicitly, or the window may reuse the join's skewed per-session partitioning.
        runs = _merge_runs(
            _with_time_slice(runs, hot_keys).repartition(*_SLICE_KEY), _SLICE_KEY
        )
        # Only the first and last run in a slice can cross a slice boundary.
        is_first_or_last = (col("_run") == 1) | isnull("broken_ts")
        is_boundary_run = (col("_slice") != _UNSPLIT_SLICE_ID) & is_first_or_last
        boundary_runs = _merge_runs(runs.filter(is_boundary_run), BAR_KEY)
        runs = runs.filter(~is_boundary_run).drop("_slice").unionByName(boundary_runs)
    return runs.filter(isnotnull("side")).select(
        "ticker", col("ts").alias("start_ts"), "end_ts", "side", "ticks", "broken_ts"
    )


def relative_power(ticks: DataFrame, group_history: DataFrame) -> DataFrame:
    """Divide each tick's buyer power by the latest same-day market reading at or before it.

    This as-of join avoids sorting the ticks. Each reading is exploded into the five-minute buckets
    its validity interval overlaps, and each tick is joined only to the readings in its bucket.
    """
    market = group_history.filter(
        (col("basket") == MARKET_BASKET) & isnotnull("i_buy_pow")
    )
    date_window = Window.partitionBy(to_date("ts")).orderBy("ts")
    readings = market.select(
        col("ts").alias("market_ts"),
        col("i_buy_pow").alias("market_power"),
        lead("ts").over(date_window).alias("until"),
        isnull(lag("ts").over(date_window)).alias("opens_day"),
    )
    start_second = (
        floor(second_of_day(col("market_ts")) / _AS_OF_BUCKET_SECONDS)
        * _AS_OF_BUCKET_SECONDS
    )
    end_second = coalesce(second_of_day(col("until")), lit(SECONDS_PER_DAY - 1))
    bucket_starts = explode(
        sequence(start_second, end_second, lit(_AS_OF_BUCKET_SECONDS))
    )
    bucket_ts = timestamp_from_day_seconds(to_date("market_ts"), col("start"))
    buckets = readings.withColumn("start", bucket_starts).withColumn(
        "bucket", bucket_ts
    )

    ts = col("ts")
    ticks = ticks.select(
        "ticker",
        ts,
        "i_buy_pow",
        truncate_time(ts, _AS_OF_BUCKET_SECONDS).alias("bucket"),
    )
    # Ticks before a day's first reading also match it, so they are kept with null market values.
    has_started = ts >= col("market_ts")
    has_expired = coalesce(ts >= col("until"), lit(False))
    joined = lookup_join(ticks, buckets, ["bucket"], "left", xxhash64("ticker", ts))
    joined = joined.filter(
        isnull("market_ts") | ((has_started | col("opens_day")) & ~has_expired)
    )
    market_cols = {
        name: when(has_started, col(name)) for name in ("market_ts", "market_power")
    }
    ratio = safe_ratio(col("i_buy_pow"), col("market_power")).alias("relative_power")
    return joined.withColumns(market_cols).select(
        "ticker", "ts", "i_buy_pow", *market_cols, ratio
    )


def _with_time_slice(ticks: DataFrame, hot_keys: DataFrame) -> DataFrame:
    time_slice = (interval_since_midnight(col("ts")) * _SLICES_PER_SECOND).cast("int")
    slice_id = when(col("_tasks") > 1, time_slice).otherwise(_UNSPLIT_SLICE_ID)
    return (
        with_task_counts(ticks, hot_keys).withColumn("_slice", slice_id).drop("_tasks")
    )


def _merge_runs(runs: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge each run into the previous one if that run has the same side and no ``broken_ts``.

    This is a gaps-and-islands grouping. A run starts at ``ts``, and a single tick is a run of
    length one. ``_run`` numbers the merged runs.
    """
    window = Window.partitionBy(*partition_cols).orderBy("ts")
    open_run_side = when(isnull("broken_ts"), struct("side"))
    is_run_start = ~lag(open_run_side).over(window).eqNullSafe(struct("side"))
    flagged = runs.withColumns(
        {
            "_starts": is_run_start,
            "_next": coalesce("broken_ts", lead("ts").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.withColumn("_run", count_if("_starts").over(running_window))
        .groupBy(*partition_cols, "_run", "side")
        .agg(
            F.min("ts").alias("ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("ticks").alias("ticks"),
            max_by("_next", "ts").alias("broken_ts"),
        )
    )

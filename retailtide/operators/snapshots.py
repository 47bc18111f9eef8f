"""Changes in the feed and its tickers between consecutive snapshots.

Timestamps have one-second resolution, so a date has at most 86,400 snapshots and at most that many
quotes per ticker. To stay bounded, each window partition covers one date or has one row per date.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from retailtide.functions.indicators import per_capita
from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import materialize

_RETAIL_TOTALS = {"buy": ("vol_buy_r", "no_buy_r"), "sell": ("vol_sell_r", "no_sell_r")}


def feed_quality_audit(typed_snapshots: DataFrame) -> DataFrame:
    """Compute data quality metrics for each snapshot.

    Reports its size, duplicate and inconsistent row counts, and the seconds since the previous
    snapshot on the same date.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    volume, close = col("volume"), col("close")
    has_null_totals = reduce(
        or_, (isnull(name) for columns in _RETAIL_TOTALS.values() for name in columns)
    )
    buy_volume = col("vol_buy_r") + col("vol_buy_i")
    sell_volume = col("vol_sell_r") + col("vol_sell_i")
    distinct_rows = (
        typed_snapshots.dropna(subset="ts").groupBy(*typed_snapshots.columns).count()
    )
    metrics = distinct_rows.groupBy("ts").agg(
        F.sum("count").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_rows_where(has_null_totals).alias("missing_traders"),
        count_rows_where((buy_volume != volume) | (sell_volume != volume)).alias(
            "unbalanced"
        ),
        count_rows_where((close > col("day_ul")) | (close < col("day_ll"))).alias(
            "beyond_limits"
        ),
    )
    interval = col("ts") - lag("ts").over(
        Window.partitionBy(to_date("ts")).orderBy("ts")
    )
    return metrics.withColumn("seconds_since_previous", interval.cast("bigint"))


def ticker_universe(quotes: DataFrame) -> DataFrame:
    """List the tickers in each snapshot, flagging those absent from the previous snapshot."""
    quote_keys = materialize(quotes.select("ticker", "date", "ts"))
    snapshots = _with_previous_ts(quote_keys.select("date", "ts").distinct(), [])
    snapshots = snapshots.select("ts", col("previous_ts").alias("previous_snapshot"))
    joined = lookup_join(
        _with_previous_ts(quote_keys, ["ticker"]), snapshots, ["ts"], "inner", "ticker"
    )
    in_previous_snapshot = coalesce(
        col("previous_ts") == col("previous_snapshot"), lit(False)
    )
    return joined.select(
        "ts", "ticker", (~in_previous_snapshot).alias("entered"), "first_seen"
    )


def large_retail_orders(quotes: DataFrame, threshold: float = 100) -> DataFrame:
    """Find quotes where the traded value per new retail trader is at least ``threshold``.

    Shares and traders are deltas from the ticker's previous quote in the same session.
    """
    session_window = Window.partitionBy("ticker", "date").orderBy("ts")

    def delta(column_name: str) -> Column:
        return col(column_name) - lag(column_name).over(session_window)

    side_deltas = [
        struct(
            lit(side).alias("side"),
            delta(shares).alias("shares"),
            delta(traders).alias("traders"),
        )
        for side, (shares, traders) in _RETAIL_TOTALS.items()
    ]
    shares = col("shares")
    traders = col("traders")
    return (
        quotes.withColumns(
            {
                "previous_ts": lag("ts").over(session_window),
                "sides": array(*side_deltas),
            }
        )
        .select("ticker", "ts", "previous_ts", "final", inline("sides"))
        .withColumn("per_capita", per_capita(shares, traders))
        .filter((shares > 0) & (traders > 0) & (col("per_capita") >= threshold))
        .select(
            "ticker", "ts", "side", "previous_ts", "shares", "traders", "per_capita"
        )
    )


def _with_previous_ts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``previous_ts`` (across dates) and ``first_seen`` (the earliest ts) within each group."""
    date_window = Window.partitionBy(*group_cols).orderBy("date")
    daily_bounds = df.groupBy(*group_cols, "date").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    daily_bounds = daily_bounds.select(
        *group_cols,
        "date",
        lag("last").over(date_window).alias("carried"),
        F.min("first").over(date_window).alias("first_seen"),
    )
    previous_intraday_ts = lag("ts").over(
        Window.partitionBy(*group_cols, "date").orderBy("ts")
    )
    joined = df.join(daily_bounds, [*group_cols, "date"])
    return joined.withColumn(
        "previous_ts", coalesce(previous_intraday_ts, "carried")
    ).drop("carried")

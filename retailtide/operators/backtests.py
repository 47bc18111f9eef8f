"""Backtests of how well retail flow predicts returns over the full daily history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from retailtide.functions.indicators import log_power, queue_side
from retailtide.functions.numbers import price_ratio, safe_ratio
from retailtide.operators.bars import WEEK_SESSIONS, date_asc_window, forward_return
from retailtide.operators.lists import (
    EXCLUDED_LIST,
    exclude_tickers,
    get_all_list_members,
    get_list_tickers,
    join_list_members,
)
from retailtide.operators.ordering import exact_median, with_row_number
from retailtide.operators.screens import (
    DEFAULT_PERSISTENCE_RULE,
    STRONG_POWER,
    flow_filter,
    with_signals,
)
from retailtide.sources.scratch import materialize

_NUM_DECILES = 10


def screen_backtest(
    daily: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compare the forward returns of each screen's signals with the market's on the same dates."""
    forward_returns = (
        struct(lit(horizon).alias("horizon"), forward_return(horizon).alias("return"))
        for horizon in horizons
    )
    bars = with_signals(daily).select(
        "date", "signals", array(*forward_returns).alias("later")
    )
    returns = (
        materialize(bars)
        .select("date", "signals", inline("later"))
        .dropna(subset="return")
    )
    market = returns.groupBy("date", "horizon").agg(
        avg("return").alias("market_return")
    )
    signals = returns.select(
        "date", "horizon", "return", explode("signals").alias("screen")
    )
    signals = signals.dropna(subset="screen")

    group_cols = ["screen", "horizon"]
    # Market returns have one row per date and horizon, so they are small enough to broadcast.
    summary = (
        signals.join(broadcast(market), ["date", "horizon"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("signals"),
            count_if(col("return") > 0).alias("winners"),
            avg("return").alias("mean_return"),
            avg("market_return").alias("mean_market_return"),
        )
    )
    medians = exact_median(signals.drop("date"), group_cols, "return", lit(1))
    median_return = col("median").alias("median_return")
    return summary.join(medians, group_cols).select(
        *group_cols,
        "signals",
        "winners",
        "mean_return",
        median_return,
        "mean_market_return",
    )


def watchlist_performance(
    lists: DataFrame, daily: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute each list's equal-weighted index ``level`` from ``base``, and its running ``peak``.

    ``market_level`` tracks all tickers over the same dates. Both indices ignore excluded tickers,
    and bars with a null price change or a loss of 100 percent or more.
    """
    bars = daily.filter(col("close_percent") > -100).select(
        "ticker", "date", "close_percent"
    )
    bars = exclude_tickers(bars, get_list_tickers(lists, EXCLUDED_LIST))
    growth = 1 + avg("close_percent") / 100
    # One row per date, so this is small enough to broadcast.
    market = broadcast(bars.groupBy("date").agg(growth.alias("market_growth")))
    holdings = join_list_members(bars, get_all_list_members(lists)).groupBy(
        "list_name", "date"
    )
    running_window = Window.partitionBy("list_name").orderBy("date")
    level, market_level = (
        base * product(column).over(running_window)
        for column in ("growth", "market_growth")
    )
    return (
        holdings.agg(count("*").alias("tickers"), growth.alias("growth"))
        .join(market, "date")
        .withColumns({"level": level, "market_level": market_level})
        .withColumn("peak", greatest(lit(base), F.max("level").over(running_window)))
        .select("list_name", "date", "tickers", "level", "peak", "market_level")
    )


def threshold_sweep(
    daily: DataFrame,
    powers: Sequence[float] = (1.0, 1.25, 1.5, 2.0, 3.0),
    buys: Sequence[int] = (10, 15, 20, 30),
    hits: Sequence[int] = (3, 4, 5),
    horizon: int = WEEK_SESSIONS,
) -> DataFrame:
    """Compute the signal count and mean forward return for every combination of screen thresholds.

    Each bar is counted once, in the grid cell of the highest thresholds it meets. Each cell is then
    rolled up into every combination at or below it, so a finer grid needs no extra scans.
    """
    grid = {
        "min_power": [float(power) for power in powers],
        "min_buy": buys,
        "min_hits": hits,
    }
    predicates = {
        "min_power": lambda threshold: col("i_buy_pow") >= threshold,
        "min_buy": lambda threshold: col("i_buy_per_capita") > threshold,
        "min_hits": lambda threshold: col("hits") >= threshold,
    }

    def max_threshold_met(name: str) -> Column:
        thresholds = sorted(grid[name], reverse=True)
        return coalesce(*(when(predicates[name](t), t) for t in thresholds)).alias(name)

    cells = (
        daily.withColumns(
            {
                "hits": DEFAULT_PERSISTENCE_RULE.trailing_hits(),
                "return": forward_return(horizon),
            }
        )
        .filter(flow_filter(min(powers), min(buys)) & (col("low") < col("up_level")))
        .groupBy(
            *map(max_threshold_met, grid),
            (col("last") == col("up_level")).alias("at_limit"),
        )
        .agg(
            count("*").alias("signals"),
            count("return").alias("measured"),
            F.sum("return").alias("returns"),
        )
        .dropna(subset=[*grid, "at_limit"])
    )
    # Add two empty cells at the highest thresholds so combinations without signals still get a row.
    empty_cells = daily.sparkSession.range(1, numPartitions=1).select(
        *(lit(max(thresholds)).alias(name) for name, thresholds in grid.items()),
        explode(lit([True, False])).alias("at_limit"),
        lit(0).alias("signals"),
        lit(0).alias("measured"),
    )
    cells = cells.unionByName(empty_cells, allowMissingColumns=True)
    for name, thresholds in grid.items():
        cells = cells.withColumn("level", explode(lit(sorted(set(thresholds)))))
        cells = cells.filter(col("level") <= col(name)).withColumn(name, col("level"))
    return cells.groupBy(*grid, "at_limit").agg(
        F.sum("signals").alias("signals"),
        F.sum("measured").alias("measured"),
        safe_ratio(F.sum("returns"), F.sum("measured")).alias("mean_return"),
    )


def queue_follow_through(daily: DataFrame) -> DataFrame:
    """Summarize the next bar after a close in a price-limit queue, by side and buyer strength.

    A ``locked`` queue lasted the whole session, which the screens treat as untradable.
    """
    side = queue_side(col("last"))
    bars = daily.select(
        side.alias("side"),
        coalesce(col("low") == col("high"), lit(False)).alias("locked"),
        coalesce(col("i_buy_pow") >= STRONG_POWER, lit(False)).alias("strong_buyers"),
        (lead(side).over(date_asc_window()) == side).alias("again"),
        (price_ratio(lead("open").over(date_asc_window()), col("close")) - 1).alias(
            "gap"
        ),
        forward_return(1).alias("return"),
    )
    return (
        bars.dropna(subset=["side", "return"])
        .groupBy("side", "locked", "strong_buyers")
        .agg(
            count("*").alias("queues"),
            count_if("again").alias("queued_again"),
            avg("gap").alias("mean_opening_gap"),
            avg("return").alias("mean_return"),
        )
    )


def power_decile_returns(daily: DataFrame) -> DataFrame:
    """Compute the mean next-bar return for each date and buyer-power decile."""
    bars = daily.select(
        "date", "ticker", "i_buy_pow", forward_return(1).alias("return")
    )
    ranked = with_row_number(
        bars.filter(isnotnull("i_buy_pow")), ["date"], ["i_buy_pow", "ticker"]
    )
    decile = floor((col("position") - 1) * _NUM_DECILES / col("total")) + 1
    return ranked.groupBy("date", decile.cast("int").alias("decile")).agg(
        count("*").alias("bars"),
        F.min("i_buy_pow").alias("min_power"),
        F.max("i_buy_pow").alias("max_power"),
        count("return").alias("measured"),
        avg("return").alias("mean_return"),
    )


def flow_return_regression(daily: DataFrame, min_points: int = 20) -> DataFrame:
    """Fit a least-squares regression of next-bar return on log buyer power for each ticker."""
    points = daily.select(
        "ticker", log_power().alias("x"), forward_return(1).alias("y")
    ).dropna()
    fits = points.groupBy("ticker").agg(
        count("*").alias("points"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
        when(F.min("y") < F.max("y"), regr_r2("y", "x")).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    return fits.filter(col("varies") & (col("points") >= min_points)).drop("varies")

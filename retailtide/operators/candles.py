"""Chart-ready OHLC candles for price and the flow indicators.

Ticks are first reduced to one row per ticker and date in a single aggregation, so that downstream
joins and windows are not skewed by high-activity tickers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    to_date,
    try_sum,
    when,
)

from retailtide.functions.aggregates import OHLC, first_non_null, last_non_null, ohlc
from retailtide.functions.jalali import month_start, to_jalali, week_start
from retailtide.functions.numbers import safe_ratio
from retailtide.operators.bars import get_latest_sessions, date_desc_window
from retailtide.operators.group_flow import MARKET_BASKET
from retailtide.schemas import BAR_KEY, FLOW_VALUE_COLUMNS

INDICATOR_SESSIONS = 60
DEFAULT_PRICE_SESSIONS = 59

# Maps each chart series name to its indicator column.
SERIES_COLUMNS = {
    "power": "i_buy_pow",
    "buy": "i_buy_per_capita",
    "sell": "i_sell_per_capita",
}


def candle_direction() -> Column:
    """Return ``up`` if a candle closed at or above its open, ``down`` if below, else null."""
    close, open_ = col("close"), col("open")
    return when(close >= open_, "up").when(close < open_, "down")


def with_candle_geometry(candles: DataFrame) -> DataFrame:
    """Add the columns needed to draw a candle as bars: direction, signed body and both wicks."""
    open_, high, low, close = (col(field).cast("bigint") for field in OHLC)
    has_body = open_.isNotNull() & close.isNotNull()
    return candles.withColumns(
        {
            "direction": candle_direction(),
            "body": close - open_,
            "upper_wick": when(has_body, high - greatest(open_, close)),
            "lower_wick": when(has_body, low - least(open_, close)),
        }
    )


def price_candles(
    daily: DataFrame, num_sessions: int = DEFAULT_PRICE_SESSIONS
) -> DataFrame:
    """Build candles from each ticker's latest bars.

    The close is the last traded price, not the official closing price.
    """
    return get_latest_sessions(_select_price_bars(daily), num_sessions)


def session_candles(ticks: DataFrame) -> DataFrame:
    """Build per-session candles for price and the four flow indicators, in long format."""
    metrics = ("last_price", *FLOW_VALUE_COLUMNS)
    session_ohlc = _aggregate_session_ohlc(
        ticks,
        {f"{metric}_": metric for metric in metrics},
        *(count(metric).alias(f"{metric}_count") for metric in metrics),
    )
    candle_structs = (
        struct(
            lit(metric).alias("metric"),
            *_cast_ohlc_to_double(f"{metric}_"),
            col(f"{metric}_count").alias("observations"),
        )
        for metric in metrics
    )
    return session_ohlc.select(*BAR_KEY, inline(array(*candle_structs)))


def with_daily_volume(candles: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the daily ``volume`` and a ``has_bar`` flag, which is null if no daily bar matches."""
    volumes = daily.select(*BAR_KEY, "volume", lit(True).alias("has_bar"))
    return candles.join(volumes, list(BAR_KEY), "left")


def build_indicator_candles(
    ticks: DataFrame,
    daily: DataFrame,
    metric: str,
    num_sessions: int = INDICATOR_SESSIONS,
) -> DataFrame:
    """Build an indicator's daily candles, with volume, for each ticker's latest sessions.

    The session limit is applied first. Sessions with no value or no daily bar are then dropped
    and are not replaced by older ones.
    """
    return _build_recent_candles(ticks, daily, {"": metric}, num_sessions)


def buy_sell_panel(
    ticks: DataFrame, daily: DataFrame, num_sessions: int = INDICATOR_SESSIONS
) -> DataFrame:
    """Build per-capita buy and sell candles aligned by date. A side with no values is null."""
    metrics_by_prefix = {f"{side}_": SERIES_COLUMNS[side] for side in ("buy", "sell")}
    return _build_recent_candles(ticks, daily, metrics_by_prefix, num_sessions)


def price_power_panel(
    ticks: DataFrame,
    daily: DataFrame,
    price_sessions: int = DEFAULT_PRICE_SESSIONS,
    power_sessions: int = INDICATOR_SESSIONS,
) -> DataFrame:
    """Build price candles with volume, aligned by date with their buyer-power candles."""
    joined = _join_bars_with_candles(ticks, daily, {"power_": SERIES_COLUMNS["power"]})
    is_recent = col("tick_recency") <= power_sessions
    power_cols = (
        when(is_recent, col(f"power_{field}")).alias(f"power_{field}") for field in OHLC
    )
    recent_bars = joined.filter(col("bar_recency") <= price_sessions)
    return recent_bars.select(*BAR_KEY, *OHLC, "volume", *power_cols)


def build_candle_series(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Build each ticker's price, power, buy and sell candles in long format, in a single pass."""
    joined = _join_bars_with_candles(
        ticks, daily, {f"{name}_": metric for name, metric in SERIES_COLUMNS.items()}
    )
    price_label = when(col("bar_recency") <= DEFAULT_PRICE_SESSIONS, "price")
    candle_structs = [struct(price_label.alias("series"), *_cast_ohlc_to_double(""))]
    for name in SERIES_COLUMNS:
        is_charted = (col("tick_recency") <= INDICATOR_SESSIONS) & isnotnull(
            f"{name}_open"
        )
        candle_structs.append(
            struct(
                when(is_charted, name).alias("series"),
                *_cast_ohlc_to_double(f"{name}_"),
            )
        )
    return (
        joined.withColumn("jalali_date", to_jalali(col("date")))
        .select(*BAR_KEY, "jalali_date", "volume", inline(array(*candle_structs)))
        .filter(isnotnull("series"))
        .select("ticker", "series", "date", "jalali_date", *OHLC, "volume")
    )


def period_candles(daily: DataFrame) -> DataFrame:
    """Roll up daily bars to trading weeks and Jalali months."""
    period_starts = {"week": week_start(col("date")), "month": month_start(col("date"))}
    period_structs = (
        struct(lit(period).alias("period"), start.alias("start_date"))
        for period, start in period_starts.items()
    )
    aggregates = {
        "bars": count("*").cast("int"),
        "open": first_non_null("open", "date"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": last_non_null("last", "date"),
        "volume": try_sum("volume"),
        "entered_money": F.sum("i_entered_money"),
        "mean_power": avg("i_buy_pow"),
    }
    group_keys = ("ticker", "period", "start_date")
    return (
        daily.select("*", inline(array(*period_structs)))
        .groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            *group_keys, to_jalali(col("start_date")).alias("jalali_start"), *aggregates
        )
    )


def group_flow_candles(group_history: DataFrame) -> DataFrame:
    """Build each basket's daily buyer-power candles, with the ratio of its close to the market's."""
    candles = group_history.groupBy("basket", to_date("ts").alias("date")).agg(
        *ohlc("i_buy_pow"), last_non_null("i_entered_money").alias("entered_money")
    )
    market_closes = candles.filter(col("basket") == MARKET_BASKET).select(
        "date", col("close").alias("market")
    )
    versus_market = safe_ratio(col("close"), col("market")).alias("versus_market")
    # Safe to broadcast: the market has only one candle per date.
    joined = candles.join(broadcast(market_closes), "date", "left")
    return joined.select("basket", "date", *OHLC, "entered_money", versus_market)


def _select_price_bars(daily: DataFrame) -> DataFrame:
    return daily.select(
        *BAR_KEY, "open", "high", "low", col("last").alias("close"), "volume"
    )


def _aggregate_session_ohlc(
    ticks: DataFrame, metrics_by_prefix: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ticks to one row per ticker and date, with prefixed OHLC columns per metric."""
    ohlc_aggs = (
        expr
        for prefix, metric in metrics_by_prefix.items()
        for expr in ohlc(metric, prefix)
    )
    return ticks.groupBy("ticker", to_date("ts").alias("date")).agg(
        *ohlc_aggs, *extra_aggs
    )


def _build_recent_candles(
    ticks: DataFrame,
    daily: DataFrame,
    metrics_by_prefix: Mapping[str, str],
    num_sessions: int,
) -> DataFrame:
    # Joining before the limit reuses the aggregate's partitioning and saves a shuffle.
    candles = get_latest_sessions(
        with_daily_volume(_aggregate_session_ohlc(ticks, metrics_by_prefix), daily),
        num_sessions,
    )
    has_values = coalesce(
        *(f"{prefix}open" for prefix in metrics_by_prefix)
    ).isNotNull()
    return candles.filter(col("has_bar") & has_values).drop("has_bar")


def _join_bars_with_candles(
    ticks: DataFrame, daily: DataFrame, metrics_by_prefix: Mapping[str, str]
) -> DataFrame:
    """Join daily bars to their indicator candles and add per-ticker recency ranks.

    ``bar_recency`` counts back from the latest bar, and ``tick_recency`` from the latest tick date.
    """
    session_ohlc = _aggregate_session_ohlc(ticks, metrics_by_prefix).withColumn(
        "has_ticks", lit(True)
    )
    bars = _select_price_bars(daily).withColumn("has_bar", lit(True))
    joined = session_ohlc.join(bars, list(BAR_KEY), "full")
    running_window = date_desc_window().rowsBetween(Window.unboundedPreceding, 0)
    recency_cols = {
        "bar_recency": count("has_bar").over(running_window),
        "tick_recency": count("has_ticks").over(running_window),
    }
    return joined.withColumns(recency_cols).filter("has_bar")


def _cast_ohlc_to_double(prefix: str) -> list[Column]:
    return [col(prefix + field).cast("double").alias(field) for field in OHLC]

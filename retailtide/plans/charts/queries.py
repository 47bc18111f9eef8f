"""Jobs that build chart-ready tables.

Jobs that accept a ``store`` read history tables from it, falling back to the data directory. A
watchlist is the union of ``tickers`` and the members of ``list_name``; if neither is given, it
defaults to the ``selected`` list.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retailtide.functions.aggregates import OHLC
from retailtide.functions.jalali import to_jalali
from retailtide.operators import candles
from retailtide.operators.calendars import calendar_gaps
from retailtide.operators.lists import SELECTED_LIST, resolve_tickers, select_tickers
from retailtide.operators.sessions import intraday_series
from retailtide.operators.skew import measured
from retailtide.plans.screens.queries import strong_non_queue_screen
from retailtide.schemas import BAR_KEY, BASKET_HISTORY, DAILY_HISTORY, TICK_HISTORY
from retailtide.session import run_concurrently
from retailtide.sources.tables import open_store, read_table, read_tables

_SERIES_KEY = ("ticker", "series")


def screened_price_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Build price candles with bodies and wicks for tickers that pass the strong screen."""
    screened_tickers = strong_non_queue_screen(
        spark, data_dir, store=store, landing=landing, as_of=as_of
    )
    daily = select_tickers(
        read_table(spark, data_dir, DAILY_HISTORY, store), screened_tickers
    )
    return candles.with_candle_geometry(candles.price_candles(daily))


def screened_power_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Build the price, buyer power and volume panel for tickers that pass the strong screen."""
    screened_tickers = strong_non_queue_screen(
        spark, data_dir, store=store, landing=landing, as_of=as_of
    )
    return candles.price_power_panel(
        *_read_ticker_histories(spark, data_dir, screened_tickers, store)
    )


def screened_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Build the screened power panel with bodies and wicks, so one screen run feeds both charts."""
    panel = screened_power_panel(
        spark, data_dir, store=store, landing=landing, as_of=as_of
    )
    return candles.with_candle_geometry(panel)


def watchlist_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    tickers: Sequence[str] | None = None,
    list_name: str | None = None,
) -> DataFrame:
    """Build the price, buyer power, buy and sell candles for a watchlist.

    Writes the candles to the store as ``watchlist_candles``, their calendar gaps (axis breaks) as
    ``watchlist_gaps``, and each ticker's latest session as ``watchlist_sessions``.
    """
    ticks, daily = _read_watchlist_histories(spark, data_dir, tickers, list_name, store)
    with open_store(spark, data_dir, store).load() as load:
        series, _ = run_concurrently(
            spark,
            lambda: load.deliver(
                "watchlist_candles", candles.build_candle_series(ticks, daily)
            ),
            lambda: load.deliver("watchlist_sessions", intraday_series(ticks)),
        )
        load.deliver("watchlist_gaps", calendar_gaps(series, _SERIES_KEY))
    return series


def watchlist_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    list_name: str | None = None,
) -> DataFrame:
    """Find the calendar days missing from each of a watchlist's candle series."""
    series = candles.build_candle_series(
        *_read_watchlist_histories(spark, data_dir, tickers, list_name)
    )
    return calendar_gaps(series, _SERIES_KEY)


def watchlist_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    list_name: str | None = None,
) -> DataFrame:
    """Return intraday price and retail flow for each watchlist ticker's latest session."""
    ticks, _ = _read_watchlist_histories(spark, data_dir, tickers, list_name)
    return intraday_series(ticks)


def candle_geometry(
    spark: SparkSession,
    data_dir: str,
    *,
    sessions: int = candles.DEFAULT_PRICE_SESSIONS,
) -> DataFrame:
    """Build each ticker's price candles with direction, body and wicks, for plotting as bars."""
    daily = read_table(spark, data_dir, DAILY_HISTORY)
    return candles.with_candle_geometry(candles.price_candles(daily, sessions))


def price_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    sessions: int = candles.DEFAULT_PRICE_SESSIONS,
) -> DataFrame:
    """Build price candles with volume and a Jalali date label for each ticker's latest sessions."""
    return candles.price_candles(
        read_table(spark, data_dir, DAILY_HISTORY), sessions
    ).select(
        *BAR_KEY,
        to_jalali(col("date")).alias("jalali_date"),
        *OHLC,
        "volume",
        candles.candle_direction().alias("direction"),
    )


def power_candles(
    spark: SparkSession, data_dir: str, *, sessions: int = candles.INDICATOR_SESSIONS
) -> DataFrame:
    """Build daily candles of retail buyer power for each ticker's latest sessions."""
    return candles.build_indicator_candles(
        *_read_histories(spark, data_dir), "i_buy_pow", sessions
    )


def buy_candles(
    spark: SparkSession, data_dir: str, *, sessions: int = candles.INDICATOR_SESSIONS
) -> DataFrame:
    """Build daily candles of per-capita retail buy value for each ticker's latest sessions."""
    return candles.build_indicator_candles(
        *_read_histories(spark, data_dir), "i_buy_per_capita", sessions
    )


def sell_candles(
    spark: SparkSession, data_dir: str, *, sessions: int = candles.INDICATOR_SESSIONS
) -> DataFrame:
    """Build daily candles of per-capita retail sell value for each ticker's latest sessions."""
    return candles.build_indicator_candles(
        *_read_histories(spark, data_dir), "i_sell_per_capita", sessions
    )


def price_power_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of price candles, buyer power candles and volume for every ticker."""
    return candles.price_power_panel(*_read_histories(spark, data_dir))


def buy_sell_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of each ticker's per-capita buy and sell candles, aligned by date."""
    return candles.buy_sell_panel(*_read_histories(spark, data_dir))


def session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price and flow indicator candles for every session in the tick history."""
    return candles.session_candles(read_table(spark, data_dir, TICK_HISTORY))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles per trading week and Jalali month, with volume and retail money flow."""
    return candles.period_candles(read_table(spark, data_dir, DAILY_HISTORY))


def group_flow_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily buyer power candles for the market and large caps, compared with the market."""
    return candles.group_flow_candles(read_table(spark, data_dir, BASKET_HISTORY))


def _read_histories(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> list[DataFrame]:
    return read_tables(spark, data_dir, TICK_HISTORY, DAILY_HISTORY, store=store)


def _read_ticker_histories(
    spark: SparkSession, data_dir: str, tickers: DataFrame, store: str | None
) -> list[DataFrame]:
    tickers = measured(tickers.select("ticker"))
    return [
        select_tickers(history, tickers)
        for history in _read_histories(spark, data_dir, store)
    ]


def _read_watchlist_histories(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None,
    list_name: str | None,
    store: str | None = None,
) -> list[DataFrame]:
    if tickers is None and list_name is None:
        list_name = SELECTED_LIST
    return _read_ticker_histories(
        spark, data_dir, resolve_tickers(spark, data_dir, tickers, list_name), store
    )

"""Screen queries over the latest snapshot, historical snapshots and stored daily bars.

With ``as_of``, the latest snapshot at or before that time is screened, only bars up to its date
are used for confirmation, and the current-market table is not updated. A store's daily history
takes precedence over the one in the data directory.
"""

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from retailtide.operators import cleaning, screens
from retailtide.operators.histories import update_current_market
from retailtide.operators.loads import ingest_raw_feed, load_daily
from retailtide.schemas import CURRENT_MARKET, DAILY_HISTORY, TICKER_LISTS
from retailtide.sources.landing import read_snapshots
from retailtide.sources.store import Load
from retailtide.sources.tables import open_store, read_table, read_tables

_OUTPUT_COLUMNS = ("ticker", *screens.SCREENED_COLUMNS, "hits", "position")


def queue_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
    min_power: float = screens.QUEUE_SCREEN.min_power,
    min_buy: float = screens.MIN_BUY,
    min_sell: float = screens.MIN_SELL,
    sessions: int = screens.DEFAULT_PERSISTENCE_RULE.sessions,
    min_hits: int = screens.DEFAULT_PERSISTENCE_RULE.min_hits,
) -> DataFrame:
    """Find tickers at their upper limit with buyer power >= 1.5 and hits in 4 of 5 sessions."""
    screen = _override_thresholds(screens.QUEUE_SCREEN, min_power, min_buy, min_sell)
    rule = screens.PersistenceRule(sessions, min_hits)
    return _run_screen(spark, data_dir, screen, rule, store, landing, as_of)


def non_queue_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
    min_power: float = screens.NON_QUEUE_SCREEN.min_power,
    min_buy: float = screens.MIN_BUY,
    min_sell: float = screens.MIN_SELL,
    sessions: int = screens.DEFAULT_PERSISTENCE_RULE.sessions,
    min_hits: int = screens.DEFAULT_PERSISTENCE_RULE.min_hits,
) -> DataFrame:
    """Find tickers not at their upper limit with buyer power >= 1 and hits in 4 of 5 sessions."""
    screen = _override_thresholds(
        screens.NON_QUEUE_SCREEN, min_power, min_buy, min_sell
    )
    rule = screens.PersistenceRule(sessions, min_hits)
    return _run_screen(spark, data_dir, screen, rule, store, landing, as_of)


def strong_non_queue_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
    min_power: float = screens.STRONG_NON_QUEUE_SCREEN.min_power,
    min_buy: float = screens.MIN_BUY,
    min_sell: float = screens.MIN_SELL,
    sessions: int = screens.DEFAULT_PERSISTENCE_RULE.sessions,
    min_hits: int = screens.DEFAULT_PERSISTENCE_RULE.min_hits,
) -> DataFrame:
    """Find tickers not at their upper limit with buyer power >= 1.5 and hits in 4 of 5 sessions."""
    screen = _override_thresholds(
        screens.STRONG_NON_QUEUE_SCREEN, min_power, min_buy, min_sell
    )
    rule = screens.PersistenceRule(sessions, min_hits)
    return _run_screen(spark, data_dir, screen, rule, store, landing, as_of)


def end_of_day_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load the daily bars, then run all screens against the updated history."""
    table_store = open_store(spark, data_dir, store, DAILY_HISTORY)
    with table_store.load() as load:
        load_daily(load, ingest_raw_feed(load, data_dir, landing))
    with table_store.load() as load:
        market = load.read(CURRENT_MARKET)
        daily_history = load.read(DAILY_HISTORY)
        confirmed = _screen_snapshot(
            load, market, daily_history, screens.SCREENS, "end_of_day"
        )
    return confirmed.select("screen", *_OUTPUT_COLUMNS)


def explain_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
    min_power: float = 1.25,
    min_buy: float = 20,
    min_sell: float = 8,
    at_limit: bool = False,
    sessions: int = 10,
    min_hits: int = 6,
    hit_power: float = 1,
    hit_buy: float = 12,
    hit_sell: float = 5,
) -> DataFrame:
    """Screen the market with custom thresholds and report which checks each ticker fails.

    The ``min_`` thresholds apply to the live quote. The ``hit_`` thresholds apply to each of the
    last ``sessions`` bars, of which at least ``min_hits`` must pass.
    """
    screen = screens.Screen("own", min_power, at_limit, min_buy, min_sell)
    rule = screens.PersistenceRule(sessions, min_hits, hit_power, hit_buy, hit_sell)
    snapshot = cleaning.get_latest_snapshot(
        read_snapshots(spark, data_dir, landing), as_of
    )
    daily_history = read_table(spark, data_dir, DAILY_HISTORY)
    return screens.explain_screen(
        cleaning.clean_snapshots(snapshot), daily_history, screen, rule
    )


def screen_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Rank the live candidates of all three screens by buyer power, without checking history."""
    snapshot = cleaning.get_latest_snapshot(
        read_snapshots(spark, data_dir, landing), as_of
    )
    candidates = screens.get_screen_candidates(cleaning.clean_snapshots(snapshot))
    return screens.rank_by_power(candidates.drop("ts", "date"))


def persistence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each ticker's last five sessions showed strong retail buying."""
    return screens.persistence_count(read_table(spark, data_dir, DAILY_HISTORY))


def screen_replay(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Replay all three screens on every snapshot, using only the history before its session."""
    quotes = cleaning.clean_snapshots(read_snapshots(spark, data_dir, landing))
    return screens.replay_screens(quotes, read_table(spark, data_dir, DAILY_HISTORY))


def daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three screens to every stored bar to get the end-of-day signal history."""
    return screens.daily_signals(read_table(spark, data_dir, DAILY_HISTORY))


def watchlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each watchlist: persistently bought tickers, their inflow and the strongest one."""
    return screens.watchlist_summary(
        *read_tables(spark, data_dir, TICKER_LISTS, DAILY_HISTORY)
    )


def _override_thresholds(
    screen: screens.Screen, power: float, buy: float, sell: float
) -> screens.Screen:
    return replace(screen, min_power=power, min_buy=buy, min_sell=sell)


def _run_screen(
    spark: SparkSession,
    data_dir: str,
    screen: screens.Screen,
    rule: screens.PersistenceRule,
    store: str | None,
    landing: str | None,
    as_of: datetime.datetime | None,
) -> DataFrame:
    daily_history = read_table(spark, data_dir, DAILY_HISTORY, store)
    with open_store(spark, data_dir, store).load() as load:
        raw_feed = ingest_raw_feed(load, data_dir, landing)
        if as_of is None:
            market = update_current_market(load, raw_feed)
        else:
            market = cleaning.type_snapshots(
                cleaning.get_latest_snapshot(raw_feed, as_of)
            )
        return _screen_snapshot(
            load, market, daily_history, [screen], screen.name, rule
        ).select(*_OUTPUT_COLUMNS)


def _screen_snapshot(
    load: Load,
    market: DataFrame,
    daily_history: DataFrame,
    selected_screens: Sequence[screens.Screen],
    name: str,
    rule: screens.PersistenceRule = screens.DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Screen one typed snapshot and write ``<name>_candidates`` and ``<name>_confirmed``."""
    quotes = cleaning.drop_conflicting_quotes(cleaning.reconcile_quotes(market))
    candidates = screens.rank_by_power(
        screens.get_screen_candidates(quotes, selected_screens)
    )
    candidates = load.deliver(f"{name}_candidates", candidates)
    confirmed = screens.confirm_candidates(
        candidates.drop("position"), daily_history, rule
    )
    confirmed = load.deliver(f"{name}_confirmed", screens.rank_by_power(confirmed))
    return confirmed.orderBy("screen", "position")

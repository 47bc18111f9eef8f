"""Jobs that load data into a store, whose history tables are seeded from the data directory."""

import dataclasses
import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from retailtide.operators import histories, loads, rows, sessions
from retailtide.operators.candles import INDICATOR_SESSIONS
from retailtide.operators.cleaning import get_closing_snapshots, clean_session_quotes
from retailtide.operators.exports import classify_corrections
from retailtide.operators.group_flow import group_rows
from retailtide.operators.lists import resolve_tickers, select_tickers
from retailtide.operators.restatements import restate_history
from retailtide.schemas import (
    BAR_EXPORTS,
    BAR_KEY,
    BASKET_HISTORY,
    DAILY_HISTORY,
    LEGACY_TICKS,
    ORIGINAL_BARS,
    TICK_HISTORY,
    TICKER_LISTS,
)
from retailtide.sources.landing import read_feed_lines, read_snapshots
from retailtide.sources.tables import (
    open_store,
    read_date_range,
    read_table,
    read_tables,
)


def ingest_intraday(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    on_duplicate: str = "skip",
) -> DataFrame:
    """Run the intraday load: append the feed's ticks and its market and large-cap aggregates.

    Also quarantines rejected rows and refreshes the current market table. Returns the new ticks.
    """
    ticker_lists = read_table(spark, data_dir, TICKER_LISTS)
    with open_store(
        spark, data_dir, store, TICK_HISTORY, BASKET_HISTORY
    ).load() as load:
        raw = loads.ingest_raw_feed(load, data_dir, landing)
        return loads.load_intraday(load, raw, ticker_lists, on_duplicate)


def ingest_group_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    on_duplicate: str = "skip",
) -> DataFrame:
    """Append only the market and large-cap flow, and return the full basket history."""
    ticker_lists = read_table(spark, data_dir, TICKER_LISTS)
    with open_store(spark, data_dir, store, BASKET_HISTORY).load() as load:
        quotes = clean_session_quotes(loads.ingest_raw_feed(load, data_dir, landing))
        histories.append_basket_flow(
            load, group_rows(quotes, ticker_lists), on_duplicate
        )
    return load.store.read(BASKET_HISTORY)


def ingest_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    on_duplicate: str = "skip",
) -> DataFrame:
    """Run the daily load: append each date's last snapshot as bars with their average volume.

    Also quarantines rejected rows and refreshes the current market table. Returns the new bars.
    """
    with open_store(spark, data_dir, store, DAILY_HISTORY).load() as load:
        return loads.load_daily(
            load, loads.ingest_raw_feed(load, data_dir, landing), on_duplicate
        )


def ingest_feed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    on_duplicate: str = "skip",
) -> DataFrame:
    """Load landing files into the tick history, and return the new ticks.

    Malformed and rejected lines are quarantined with their source file and line number.
    """
    with open_store(spark, data_dir, store, TICK_HISTORY).load() as load:
        return loads.load_feed_lines(
            load, read_feed_lines(spark, data_dir, landing), on_duplicate
        )


def tick_rows(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Build ticks from the feed without writing them, for a preview or another sink."""
    return rows.build_tick_rows(
        clean_session_quotes(read_snapshots(spark, data_dir, landing))
    )


def daily_rows(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Build daily bars from the feed without writing them, for a preview or another sink."""
    closing_snapshots = get_closing_snapshots(read_snapshots(spark, data_dir, landing))
    return rows.build_daily_rows(clean_session_quotes(closing_snapshots))


def strict_tick_append(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append ticks atomically per snapshot, and return the load result for each snapshot.

    A snapshot is rejected entirely if any of its ticks conflicts with a stored tick.
    """
    with open_store(spark, data_dir, store, TICK_HISTORY).load() as load:
        ticks = rows.build_tick_rows(
            clean_session_quotes(loads.ingest_raw_feed(load, data_dir, landing))
        )
        load_results = loads.load_snapshots_atomically(load, ticks)
    stored_ticks = histories.read_overlapping_rows(
        load.store.version(), TICK_HISTORY, load_results
    )
    return load_results.join(
        stored_ticks.groupBy("ts").agg(count("*").alias("stored")), "ts"
    )


def backfill_daily_bars(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Backfill gaps in the daily history from exported bars, and return the inserted bars."""
    with open_store(spark, data_dir, store, DAILY_HISTORY).load() as load:
        return loads.load_late_bars(load, read_table(spark, data_dir, BAR_EXPORTS))


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert exported corrections into the daily history, and return it with each bar's action.

    The action is relative to the original, uncorrected bar, so reruns report the same action.
    """
    with open_store(spark, data_dir, store, DAILY_HISTORY).load() as load:
        loads.load_corrected_bars(load, read_table(spark, data_dir, BAR_EXPORTS))
    bars = load.read(DAILY_HISTORY).drop("average_volume")
    actions = classify_corrections(bars, load.read(ORIGINAL_BARS))
    return bars.join(actions, list(BAR_KEY), "left").fillna({"action": "unchanged"})


def restate_signals(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert corrected bars, and log the resulting changes to averages and signals.

    Writes every bar's average volume and screen results to the store as ``bar_summary``, and the
    change log as ``restated_signals``. A bar logged as ``unchanged`` was affected by corrections to
    earlier bars.
    """
    with open_store(spark, data_dir, store, DAILY_HISTORY).load() as load:
        return restate_history(load, read_table(spark, data_dir, BAR_EXPORTS))


def archive_old_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    keep_sessions: int = INDICATOR_SESSIONS,
) -> DataFrame:
    """Move ticks no longer needed for charts to ``tick_archive``, and summarize both tables.

    Retention is per ticker: each keeps its latest sessions, even if it stopped trading long ago.
    """
    with open_store(spark, data_dir, store, TICK_HISTORY).load() as load:
        histories.archive_ticks(load, keep_sessions)
    return histories.describe_tick_stores(load.store.version())


def evolve_tick_schema(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load ticks with the legacy schema, evolve the table, then append ticks with the new schema."""
    legacy_table = dataclasses.replace(LEGACY_TICKS, name=TICK_HISTORY.name)
    legacy_ticks, ticks = read_tables(spark, data_dir, LEGACY_TICKS, TICK_HISTORY)
    target_store = open_store(spark, data_dir, store)
    with target_store.load() as load:
        histories.append_new_rows(load, legacy_table, legacy_ticks, "skip")
    with target_store.load() as load:
        load.widen(TICK_HISTORY)
        histories.append_ticks(load, ticks, "skip")
    return target_store.read(TICK_HISTORY)


def read_history(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    list_name: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read ticks for the given tickers, list members and date range. All filters are optional."""
    ticks = read_date_range(spark, data_dir, TICK_HISTORY, start, end)
    selected_tickers = resolve_tickers(spark, data_dir, tickers, list_name)
    return (
        ticks if selected_tickers is None else select_tickers(ticks, selected_tickers)
    )


def read_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    list_name: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read bars for the given tickers, list members and date range. All filters are optional."""
    bars = read_date_range(spark, data_dir, DAILY_HISTORY, start, end).drop(
        "average_volume"
    )
    selected_tickers = resolve_tickers(spark, data_dir, tickers, list_name)
    return bars if selected_tickers is None else select_tickers(bars, selected_tickers)


def tick_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions where the tick and daily histories disagree, which candles would not reveal."""
    ticks, daily = read_tables(spark, data_dir, TICK_HISTORY, DAILY_HISTORY)
    return sessions.tick_daily_reconciliation(ticks, daily)


def provisional_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build provisional daily bars from ticks for sessions whose end-of-day load was missed."""
    return sessions.provisional_bars(
        *read_tables(spark, data_dir, TICK_HISTORY, DAILY_HISTORY)
    )

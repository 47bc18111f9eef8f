"""Streaming queries that update live tables as snapshots, files and ticks arrive.

Each job processes all available files in the ``landing`` directory, or polls it if
``every_seconds`` is set. Without a landing directory, it replays the table in ``data_dir``. When
rerun on the same ``store``, it resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from retailtide.schemas import BASKET_HISTORY, DAILY_HISTORY, TICK_HISTORY, TICKER_LISTS
from retailtide.sources.store import Store
from retailtide.sources.tables import partition_tick_history, open_store, read_table
from retailtide.streaming import feed_jobs, tick_jobs
from retailtide.streaming.replay import replay
from retailtide.streaming.runner import StreamJob, start_landing_stream


def stream_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update the tick history as snapshots arrive, quarantining rejected rows."""
    if store:
        partition_tick_history(open_store(spark, data_dir, store))
    job = feed_jobs.tick_job()
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(TICK_HISTORY)


def stream_group_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update market and large-cap flow, even when a snapshot spans several batches."""
    job = feed_jobs.group_flow_job(read_table(spark, data_dir, TICKER_LISTS))
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(BASKET_HISTORY)


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each date's bars during the session, overwriting them as snapshots arrive."""
    job = feed_jobs.daily_bar_job()
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(feed_jobs.LIVE_BARS)


def stream_screen_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Run the three screens on the live feed, with one alert per ticker, session and screen."""
    job = feed_jobs.screen_alert_job(read_table(spark, data_dir, DAILY_HISTORY, store))
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(feed_jobs.SCREEN_ALERTS)


def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Parse CSV and JSON files as they arrive, and return the ledger with one row per file."""
    job = feed_jobs.feed_file_job()
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(feed_jobs.FILE_LEDGER)


def stream_latest_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a live table of the latest tick for each ticker."""
    job = tick_jobs.latest_tick_job()
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(tick_jobs.LATEST_TICKS)


def stream_power_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update each session's buyer-power candle as ticks arrive, in any order."""
    job = tick_jobs.power_candle_job()
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(tick_jobs.LIVE_POWER_CANDLES).drop("open_ts", "close_ts")


def stream_flow_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Aggregate market-wide retail buying in 30-minute windows, updating them for late ticks."""
    job = tick_jobs.flow_window_job(read_table(spark, data_dir, TICKER_LISTS))
    output_store = _run(spark, data_dir, job, store, landing, every_seconds)
    return output_store.read(tick_jobs.FLOW_WINDOWS)


def _run(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    root: str | None,
    landing: str | None,
    every_seconds: int | None,
) -> Store:
    store = open_store(spark, data_dir, root)
    if landing is None:
        replay(store, job, data_dir)
    else:
        start_landing_stream(store, job, landing, every_seconds).awaitTermination()
    return store

"""Analyses of the tick history within and across trading sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retailtide.functions.clock import SECONDS_PER_HALF_HOUR
from retailtide.operators import distributions, sequences, sessions
from retailtide.operators.cleaning import get_latest_snapshot, clean_session_quotes
from retailtide.schemas import BASKET_HISTORY, DAILY_HISTORY, TICK_HISTORY
from retailtide.sources.landing import read_snapshots
from retailtide.sources.store import Store
from retailtide.sources.tables import read_dates, read_table, read_tables


def intraday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and retail flow for each ticker's latest session, with minute timestamps."""
    version = Store(spark, data_dir).version()
    if version.holds(TICK_HISTORY):
        read_ticks_for_dates = partial(version.read, TICK_HISTORY)
        return sessions.intraday_series(
            version.read(TICK_HISTORY), read_ticks_for_dates
        )
    return sessions.intraday_series(read_table(spark, data_dir, TICK_HISTORY))


def ticker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions in which each ticker has ticks, with the tick coverage of each."""
    return sessions.ticker_sessions(read_table(spark, data_dir, TICK_HISTORY))


def intraday_bars(
    spark: SparkSession, data_dir: str, *, seconds: int = SECONDS_PER_HALF_HOUR
) -> DataFrame:
    """Resample irregular ticks into price, buyer power and volume bars (half-hourly by default)."""
    return sessions.intraday_bars(read_table(spark, data_dir, TICK_HISTORY), seconds)


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's typical buyer power and volume per half hour, to baseline live data."""
    return sessions.time_of_day_profile(
        *read_tables(spark, data_dir, TICK_HISTORY, DAILY_HISTORY)
    )


def volume_pace(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Compare each ticker's latest snapshot volume with its typical volume at that time of day."""
    quotes = clean_session_quotes(
        get_latest_snapshot(read_snapshots(spark, data_dir, landing))
    )
    read_ticks_for_dates = partial(read_dates, spark, data_dir, TICK_HISTORY)
    return sessions.volume_pace(
        quotes, read_ticks_for_dates, read_table(spark, data_dir, DAILY_HISTORY)
    )


def tick_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in volume and retail money flow between consecutive ticks."""
    return sequences.tick_increments(read_table(spark, data_dir, TICK_HISTORY))


def queue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when buy and sell queues started and ended within each session."""
    return sequences.find_queue_episodes(
        *read_tables(spark, data_dir, TICK_HISTORY, DAILY_HISTORY)
    )


def relative_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tick's buyer power with the market's latest value as of that tick."""
    return sequences.relative_power(
        *read_tables(spark, data_dir, TICK_HISTORY, BASKET_HISTORY)
    )


def flow_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 10
) -> DataFrame:
    """Detect ticks whose per-capita retail buy or sell value is far above the ticker's baseline."""
    return distributions.flow_anomalies(
        read_table(spark, data_dir, TICK_HISTORY), threshold
    )


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the screen indicators, to help calibrate thresholds."""
    return distributions.approx_flow_quantiles(
        read_table(spark, data_dir, TICK_HISTORY)
    )


def approx_strong_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of tickers with strong buying in the last day, week and month."""
    return distributions.approx_strong_tickers(
        read_table(spark, data_dir, TICK_HISTORY)
    )

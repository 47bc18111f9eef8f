"""Time series analyses of each ticker's daily bars."""

from pyspark.sql import DataFrame, SparkSession

from retailtide.operators import bars, calendars
from retailtide.operators.screens import DEFAULT_PERSISTENCE_RULE
from retailtide.schemas import BAR_KEY, DAILY_HISTORY
from retailtide.sources.tables import read_table


def average_volume(
    spark: SparkSession, data_dir: str, *, sessions: int = bars.TWO_MONTH_SESSIONS
) -> DataFrame:
    """Recompute the trailing average volume of every bar from the full history."""
    volumes = read_table(spark, data_dir, DAILY_HISTORY).select(*BAR_KEY, "volume")
    return bars.average_volume(volumes, sessions)


def volume_spikes(
    spark: SparkSession, data_dir: str, *, factor: float = 3
) -> DataFrame:
    """Find sessions with several times their average volume, and the dominant retail side."""
    return bars.volume_spikes(read_table(spark, data_dir, DAILY_HISTORY), factor)


def cumulative_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's retail money inflow over 5 and 42 sessions and since its first bar."""
    return bars.cumulative_money_flow(read_table(spark, data_dir, DAILY_HISTORY))


def buying_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bars: int = DEFAULT_PERSISTENCE_RULE.min_hits
) -> DataFrame:
    """Find streaks of strong retail buying, with their money inflow and price change."""
    return bars.find_streaks(
        read_table(spark, data_dir, DAILY_HISTORY),
        DEFAULT_PERSISTENCE_RULE.is_hit(),
        min_bars,
    )


def smoothed_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow EMAs of daily buyer power and their crossovers."""
    return bars.smoothed_power(read_table(spark, data_dir, DAILY_HISTORY))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar days missing from each ticker's history, with Jalali labels for chart axes."""
    return calendars.calendar_gaps(read_table(spark, data_dir, DAILY_HISTORY))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily date spine per ticker, forward-filling the close on non-trading days."""
    return calendars.date_spine(read_table(spark, data_dir, DAILY_HISTORY))


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the market sessions each ticker missed, and the price gap when trading resumed."""
    return calendars.find_trading_halts(read_table(spark, data_dir, DAILY_HISTORY))

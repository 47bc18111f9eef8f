"""Retail flow per quote, per basket and across the market."""

from pyspark.sql import DataFrame, SparkSession

from retailtide.functions.indicators import build_indicator_columns
from retailtide.operators import group_flow, market, snapshots
from retailtide.operators.cleaning import clean_snapshots, clean_session_quotes
from retailtide.operators.rows import with_indicators
from retailtide.schemas import DAILY_HISTORY, TICK_KEY, TICKER_LISTS
from retailtide.sources.landing import read_snapshots
from retailtide.sources.tables import read_table, read_tables


def flow_indicators(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Compute the six unrounded retail flow indicators for every quote in the feed."""
    quotes = clean_snapshots(read_snapshots(spark, data_dir, landing))
    return with_indicators(quotes).select(*TICK_KEY, *build_indicator_columns())


def market_flow(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Compute unrounded market-wide retail flow for each snapshot."""
    quotes = clean_session_quotes(read_snapshots(spark, data_dir, landing))
    return group_flow.compute_market_flow(
        quotes, read_table(spark, data_dir, TICKER_LISTS)
    )


def basket_flow(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Compute unrounded retail flow per basket and watchlist for each snapshot."""
    quotes = clean_session_quotes(read_snapshots(spark, data_dir, landing))
    return group_flow.basket_flow(quotes, read_table(spark, data_dir, TICKER_LISTS))


def large_retail_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    threshold: float = 100
) -> DataFrame:
    """Detect unusually large retail orders from the value per new trader between snapshots."""
    quotes = clean_session_quotes(read_snapshots(spark, data_dir, landing))
    return snapshots.large_retail_orders(quotes, threshold)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's market breadth for price gains, queues and retail buyer dominance."""
    return market.market_breadth(
        *read_tables(spark, data_dir, DAILY_HISTORY, TICKER_LISTS)
    )


def top_money_flow(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """Return the tickers with the largest retail inflows and outflows in each session."""
    return market.top_money_flow(read_table(spark, data_dir, DAILY_HISTORY), top)

"""Per-snapshot retail flow for the whole market and for baskets.

Group flow is computed from unrounded quotes, never from stored ticks. Tickers on the exclusion
list are left out of every group, but their own ticks are still recorded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from retailtide.functions.aggregates import group_flow_aggregates
from retailtide.operators.lists import (
    EXCLUDED_LIST,
    LARGE_CAP_LIST,
    exclude_tickers,
    get_all_list_members,
    get_list_tickers,
    join_list_members,
)
from retailtide.operators.rows import cast_to_table_schema, with_indicators
from retailtide.operators.skew import lookup_join
from retailtide.schemas import BASKET_HISTORY, FLOW_VALUE_COLUMNS

MARKET_BASKET = "market"


def compute_market_flow(quotes: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Compute the unrounded market-wide flow per snapshot."""
    return (
        _compute_ticker_flow(quotes, ticker_lists)
        .groupBy("ts")
        .agg(*group_flow_aggregates())
    )


def basket_flow(quotes: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Compute the unrounded flow per snapshot for every list except the exclusion list."""
    basket_members = get_all_list_members(
        ticker_lists.filter(col("list_name") != EXCLUDED_LIST)
    )
    member_flow = join_list_members(
        _compute_ticker_flow(quotes, ticker_lists), basket_members
    )
    member_flow = member_flow.withColumnRenamed("list_name", "basket")
    return member_flow.groupBy("basket", "ts").agg(*group_flow_aggregates())


def group_rows(quotes: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Build the market and large-cap rows for the basket history table in a single pass."""
    large_caps = get_list_tickers(ticker_lists, LARGE_CAP_LIST).withColumn(
        "large", lit(LARGE_CAP_LIST)
    )
    ticker_flow = lookup_join(
        _compute_ticker_flow(quotes, ticker_lists), large_caps, ["ticker"], "left", "ts"
    )
    member_flow = ticker_flow.withColumn(
        "basket", explode(array(lit(MARKET_BASKET), "large"))
    )
    basket_flow = (
        member_flow.dropna(subset="basket")
        .groupBy("basket", "ts")
        .agg(*group_flow_aggregates())
    )
    return cast_to_table_schema(basket_flow, BASKET_HISTORY)


def _compute_ticker_flow(quotes: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    flow = with_indicators(quotes).select("ticker", "ts", *FLOW_VALUE_COLUMNS)
    return exclude_tickers(flow, get_list_tickers(ticker_lists, EXCLUDED_LIST))

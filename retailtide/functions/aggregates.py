"""Shared aggregate expressions. All support map-side aggregation, so skewed keys stay cheap."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, max_by, min_by, when

from retailtide.functions.numbers import safe_ratio

OHLC = ("open", "high", "low", "close")


def first_non_null(column: str, order_by: str = "ts") -> Column:
    """Return the group's first non-null value, ordered by ``order_by``."""
    return min_by(column, when(isnotnull(column), col(order_by)))


def last_non_null(column: str, order_by: str = "ts") -> Column:
    """Return the group's last non-null value, ordered by ``order_by``."""
    return max_by(column, when(isnotnull(column), col(order_by)))


def ohlc(column: str, prefix: str = "") -> list[Column]:
    """Return the open, high, low and close aggregates of a column, ignoring nulls."""
    values = first_non_null(column), F.max(column), F.min(column), last_non_null(column)
    return [value.alias(prefix + name) for name, value in zip(OHLC, values)]


def group_flow_aggregates() -> list[Column]:
    """Return order-flow aggregates for a group of tickers, given one row per ticker.

    Group buyer power is the ratio of the mean per-capita buy and sell values. Averaging the
    per-ticker ratios would let thinly traded tickers with extreme values dominate.
    """
    avg_buy = avg("i_buy_per_capita")
    avg_sell = avg("i_sell_per_capita")
    return [
        count("*").alias("tickers"),
        safe_ratio(avg_buy, avg_sell).alias("i_buy_pow"),
        avg_buy.alias("i_buy_per_capita"),
        avg_sell.alias("i_sell_per_capita"),
        F.sum("i_entered_money").alias("i_entered_money"),
    ]

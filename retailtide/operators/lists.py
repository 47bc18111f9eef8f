"""Manually maintained ticker lists.

Lists grow with the market, so their size is always checked before broadcasting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit

from retailtide.functions.text import trim_to_null
from retailtide.operators.skew import (
    is_broadcastable,
    lookup_join,
    measured,
    salted_join,
)
from retailtide.schemas import TICKER_LISTS
from retailtide.sources.tables import read_table

# Reserved lists: tickers excluded from group flow, large caps, and tickers selected for reporting.
EXCLUDED_LIST = "excluded"
LARGE_CAP_LIST = "large"
SELECTED_LIST = "selected"

_MAX_IN_FILTER_TICKERS = 1000
# Approximate join fan-out (snapshots or bars per list entry); only used to tune salting.
_MIN_ROWS_PER_FILTER_VALUE = 100


def get_all_list_members(ticker_lists: DataFrame) -> DataFrame:
    """Return the distinct ``(list_name, ticker)`` pairs of all lists, with tickers trimmed."""
    return (
        ticker_lists.select("list_name", trim_to_null(col("ticker")).alias("ticker"))
        .dropna()
        .distinct()
    )


def get_list_tickers(ticker_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct trimmed tickers of one list."""
    return get_all_list_members(
        ticker_lists.filter(col("list_name") == list_name)
    ).select("ticker")


def get_user_list_members(ticker_lists: DataFrame) -> DataFrame:
    """Return the distinct ``(list_name, ticker)`` pairs of all non-reserved lists."""
    return get_all_list_members(
        ticker_lists.filter(
            ~col("list_name").isin(EXCLUDED_LIST, LARGE_CAP_LIST, SELECTED_LIST)
        )
    )


def resolve_tickers(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None,
    list_name: str | None,
) -> DataFrame | None:
    """Return the trimmed union of ``tickers`` and a stored list, or ``None`` if neither is given."""
    if tickers is None and list_name is None:
        return None
    ticker_col = explode(lit(list(tickers or ())).cast("array<string>"))
    selected = spark.range(1, numPartitions=1).select(ticker_col.alias("ticker"))
    if list_name is not None:
        selected = selected.union(
            get_list_tickers(read_table(spark, data_dir, TICKER_LISTS), list_name)
        )
    return (
        selected.select(trim_to_null(col("ticker")).alias("ticker")).dropna().distinct()
    )


def join_list_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Join quotes or bars to list members, giving one row per ``list_name`` with that ticker."""
    members = measured(members)
    if is_broadcastable(members):
        return df.join(broadcast(members), "ticker")
    # Popular tickers appear on many lists and skew the join, so salt by list name.
    return salted_join(
        members, df, ["ticker"], "inner", "list_name", _MIN_ROWS_PER_FILTER_VALUE
    )


def select_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter quotes, ticks or bars to the given tickers.

    On a large table, a short list is applied as an ``IN`` filter so that the scan can skip data.
    """
    tickers = measured(tickers.select("ticker"))
    if not is_broadcastable(df):
        ticker_rows = tickers.head(_MAX_IN_FILTER_TICKERS + 1)
        if len(ticker_rows) <= _MAX_IN_FILTER_TICKERS:
            return df.filter(col("ticker").isin([row.ticker for row in ticker_rows]))
    return lookup_join(df, tickers, ["ticker"], "left_semi", _get_time_column(df))


def exclude_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Drop the quotes, ticks or bars of the given tickers."""
    return lookup_join(
        df, tickers.select("ticker"), ["ticker"], "left_anti", _get_time_column(df)
    )


def _get_time_column(df: DataFrame) -> str:
    return "ts" if "ts" in df.columns else "date"

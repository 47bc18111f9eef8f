"""Calendar operations on time series: gap detection, date spines and trading halts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from retailtide.functions.jalali import jalali_parts, to_jalali
from retailtide.functions.numbers import price_ratio
from retailtide.operators.bars import date_asc_window, cumulative_window
from retailtide.schemas import BAR_KEY


def calendar_gaps(series: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Find the calendar days missing from each series' date range, for use as chart axis breaks."""
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    intervals = series.select(*keys, "date", datediff(next_date, "date").alias("days"))
    gaps = intervals.filter(col("days") > 1).select("*", _explode_day_offsets(1))
    missing_dates = gaps.select(*keys, date_add("date", "offset").alias("date"))
    return missing_dates.withColumn("jalali_date", to_jalali(col("date")))


def date_spine(daily: DataFrame) -> DataFrame:
    """Expand each ticker's date range to every calendar day, forward-filling the official close."""
    close_date = when(isnotnull("close"), col("date"))
    bars = daily.select(
        *BAR_KEY,
        coalesce(datediff(lead("date").over(date_asc_window()), "date"), lit(1)).alias(
            "days"
        ),
        last("close", ignorenulls=True).over(cumulative_window()).alias("close"),
        F.max(close_date).over(cumulative_window()).alias("close_date"),
    )
    spine = bars.select("*", _explode_day_offsets(0)).withColumn(
        "date", date_add("date", "offset")
    )
    year, month, day = jalali_parts(col("date"))
    return spine.select(
        *BAR_KEY,
        year.alias("jalali_year"),
        month.alias("jalali_month"),
        day.alias("jalali_day"),
        (col("offset") == 0).alias("has_bar"),
        "close",
        "close_date",
    )


def get_market_sessions(daily: DataFrame) -> DataFrame:
    """Return the dates on which any ticker has a bar, numbered from 1 as ``session``.

    With one row per date, the result is small enough to sort in a single task and broadcast.
    """
    dates = daily.select("date").distinct()
    return dates.withColumn("session", row_number().over(Window.orderBy("date")))


def find_trading_halts(daily: DataFrame) -> DataFrame:
    """Find where a ticker's consecutive bars skip market sessions, with the price ratio across."""

    def next_value(column: str) -> Column:
        return lead(column).over(date_asc_window())

    bars = daily.join(broadcast(get_market_sessions(daily)), "date")
    intervals = bars.select(
        "ticker",
        col("date").alias("last_date"),
        next_value("date").alias("resume_date"),
        (next_value("session") - col("session") - 1).alias("missed_sessions"),
        price_ratio(next_value("close"), col("close")).alias("price_ratio"),
    )
    return intervals.filter(col("missed_sessions") > 0)


def _explode_day_offsets(start: int) -> Column:
    """Explode into one row per day offset, from ``start`` up to but excluding the next date."""
    return explode(sequence(lit(start), col("days") - 1)).alias("offset")

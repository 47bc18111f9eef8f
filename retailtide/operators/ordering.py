"""Exact ranks and medians within groups of any size.

A window function sorts each group in a single task, which does not scale to groups such as all
tickers on a date or all signals of a screen. Large groups are therefore range-partitioned, and
each range's running total is offset by the total of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from retailtide.operators.skew import find_hot_keys, measured
from retailtide.sources.scratch import materialize


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` per group, and its ``total``."""
    df = measured(df)
    if find_hot_keys(df, group_cols) is None:
        return _with_window_totals(df, group_cols, order_cols, weight)

    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*group_cols, "_range"]
    range_totals = partitioned.groupBy(*range_keys).agg(F.sum(weight).alias("_size"))
    offsets = _with_window_totals(
        range_totals, group_cols, ["_range"], col("_size")
    ).select(*range_keys, (col("running") - col("_size")).alias("_before"), "total")
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, range_keys)
        .withColumn("running", col("_before") + F.sum(weight).over(running_window))
        .select(*df.columns, "running", "total")
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group's ``total`` row count."""
    return with_running_total(df, group_cols, order_cols, lit(1)).withColumnRenamed(
        "running", "position"
    )


def exact_median(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Return each group's ``median`` and ``total`` count, using ``weight`` as a row's frequency.

    For an even count, the median is the mean of the two middle values.
    """
    midpoint = col("total") / 2
    running = col("running")
    middle_rows = with_running_total(counts, group_cols, [value_col], weight).filter(
        (running >= midpoint) & (running - weight <= midpoint)
    )
    return middle_rows.groupBy(*group_cols).agg(
        avg(value_col).alias("median"), F.max("total").alias("total")
    )


def _with_window_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.sum(weight).over(running_window).alias("running"),
        F.sum(weight).over(full_window).alias("total"),
    )

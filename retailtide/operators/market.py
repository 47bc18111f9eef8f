"""Market-wide aggregates for each trading session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, row_number, when

from retailtide.operators.lists import EXCLUDED_LIST, exclude_tickers, get_list_tickers
from retailtide.operators.screens import STRONG_POWER


def market_breadth(daily: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute daily breadth: advances, declines, limit queues, strong buying and net inflow."""
    pct_change = col("close_percent")
    last_price = col("last")
    breadth = (
        exclude_tickers(daily, get_list_tickers(lists, EXCLUDED_LIST))
        .groupBy("date")
        .agg(
            count("*").alias("bars"),
            count_if(pct_change > 0).alias("rising"),
            count_if(pct_change < 0).alias("falling"),
            count_if(last_price == col("up_level")).alias("buy_queues"),
            count_if(last_price == col("down_level")).alias("sell_queues"),
            count_if(col("i_buy_pow") >= STRONG_POWER).alias("strong_buying"),
            F.sum("i_entered_money").alias("entered_money"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    running_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return breadth.withColumn(
        "advance_line", F.sum(col("rising") - col("falling")).over(running_window)
    )


def top_money_flow(daily: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each date's largest retail inflows and outflows, with their share of the side's total.

    Spark limits each task to its local ``top_n`` rows per side before the shuffle.
    """
    net_inflow = col("i_entered_money")
    side = when(net_inflow > 0, "in").otherwise("out").alias("side")
    flows = daily.filter(net_inflow != 0).select("date", side, "ticker", net_inflow)
    totals = flows.groupBy("date", "side").agg(F.sum(net_inflow).alias("total"))
    abs_flow = F.abs(net_inflow.cast("bigint"))
    position = row_number().over(
        Window.partitionBy("date", "side").orderBy(-abs_flow, "ticker")
    )
    top_flows = flows.withColumn("position", position).filter(col("position") <= top_n)
    # The totals are safe to broadcast because there are at most two rows per date.
    return top_flows.join(broadcast(totals), ["date", "side"]).select(
        "date",
        "side",
        "position",
        "ticker",
        net_inflow,
        (net_inflow / col("total")).alias("share"),
    )

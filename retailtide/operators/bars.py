"""Rolling metrics over each ticker's daily bars. Windows count bars, not calendar days."""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from retailtide.functions.arrays import array_scan
from retailtide.functions.numbers import price_ratio, safe_ratio
from retailtide.functions.reuse import evaluate_once
from retailtide.operators.lists import select_tickers
from retailtide.operators.skew import is_broadcastable
from retailtide.schemas import BAR_KEY

WEEK_SESSIONS = 5
TWO_MONTH_SESSIONS = 42

_CROSSOVER_TOLERANCE = 1e-6


def date_asc_window() -> WindowSpec:
    """Return a per-ticker window in ascending date order, bounded at one row per date."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a per-ticker window from the first row through the current row."""
    return date_asc_window().rowsBetween(Window.unboundedPreceding, 0)


def date_desc_window() -> WindowSpec:
    """Return a per-ticker window in descending date order."""
    return Window.partitionBy("ticker").orderBy(desc("date"))


def get_latest_sessions(df: DataFrame, sessions: int) -> DataFrame:
    """Return the latest ``sessions`` rows per ticker. Expects one row per ticker and date."""
    ranked = df.withColumn("_recency", row_number().over(date_desc_window()))
    return ranked.filter(col("_recency") <= sessions).drop("_recency")


def filter_to_lookback(
    daily: DataFrame, targets: DataFrame, sessions: int
) -> DataFrame:
    """Prune bars to a superset of the ``sessions`` leading up to each target ticker and date.

    For most tickers, the lookback falls within a few weeks of the target dates. Older history is
    kept only for halted and newly listed tickers, so most of it stays out of the shuffle.
    """
    if is_broadcastable(daily):
        return daily
    min_date, max_date = targets.agg(F.min("date"), F.max("date")).first()
    if min_date is None:
        return daily.limit(0)
    date = col("date")
    cutoff = min_date - datetime.timedelta(days=2 * sessions + 7)
    recent = daily.filter(date.between(cutoff, max_date))
    older = daily.filter(date < cutoff)
    if older.isEmpty():
        return recent
    covered = (
        recent.filter(date < min_date)
        .groupBy("ticker")
        .count()
        .filter(col("count") >= sessions)
    )
    uncovered = targets.select("ticker").distinct().join(covered, "ticker", "left_anti")
    return recent.unionByName(select_tickers(older, uncovered))


def forward_return(horizon: int) -> Column:
    """Compute the close-to-close return ``horizon`` bars ahead; null unless both closes are > 0."""
    return price_ratio(lead("close", horizon).over(date_asc_window()), col("close")) - 1


def average_volume(daily: DataFrame, sessions: int = TWO_MONTH_SESSIONS) -> DataFrame:
    """Add the mean volume of the preceding ``sessions`` bars, rounded half away from zero.

    The current bar is excluded, so the average is known when its session opens. Spark recomputes
    a sliding frame for every row, whereas subtracting two running totals is O(1) per row.
    Decimals keep the totals exact.
    """
    volume = col("volume").cast("decimal(19, 0)")
    lagged_volume = lag(volume, sessions).over(date_asc_window())
    preceding = date_asc_window().rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(volume).over(preceding) - coalesce(
        F.sum("_leaving").over(preceding), lit(0)
    )
    count = F.count("volume").over(preceding) - F.count("_leaving").over(preceding)
    average = F.round(try_divide(total, count)).cast("bigint")
    with_average = daily.withColumn("_leaving", lagged_volume).withColumn(
        "average_volume", average
    )
    return with_average.drop("_leaving")


def with_incremental_average_volume(
    new_bars: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Add ``average_volume`` to new bars, using both new and stored bars. Keys must not overlap."""
    value_cols = [name for name in new_bars.columns if name not in (*BAR_KEY, "volume")]
    lookback = filter_to_lookback(
        stored_bars.select(*BAR_KEY, "volume"), new_bars, TWO_MONTH_SESSIONS
    )
    bars = new_bars.select(
        *BAR_KEY, "volume", struct(*value_cols).alias("added")
    ).unionByName(lookback, allowMissingColumns=True)
    with_average = average_volume(bars).filter(isnotnull("added"))
    return with_average.select(*BAR_KEY, "volume", "added.*", "average_volume")


def volume_spikes(daily: DataFrame, factor: float = 3) -> DataFrame:
    """Find bars with at least ``factor`` times their average volume, and label the leading side."""
    volume = col("volume")
    average = col("average_volume")
    power = col("i_buy_pow")
    min_volume = average * lit(factor).cast("decimal(12, 6)")
    spikes = average_volume(daily).filter((average > 0) & (volume >= min_volume))
    return spikes.select(
        *BAR_KEY,
        "volume",
        "average_volume",
        safe_ratio(volume, average).alias("volume_ratio"),
        when(power >= 1, "buyers").when(power < 1, "sellers").alias("led_by"),
    )


def cumulative_money_flow(daily: DataFrame) -> DataFrame:
    """Compute one-week, two-month and cumulative net retail inflow, and the drawdown from peak."""
    inflow = coalesce("i_entered_money", lit(0))
    total = col("money_total")
    rolling_sums = (
        (total - lag(total, sessions, 0).over(date_asc_window())).alias(
            f"money_{sessions}"
        )
        for sessions in (WEEK_SESSIONS, TWO_MONTH_SESSIONS)
    )
    drawdown = F.max(total).over(cumulative_window()) - total
    totals = daily.select(
        *BAR_KEY, F.sum(inflow).over(cumulative_window()).alias("money_total")
    )
    return totals.select(*BAR_KEY, *rolling_sums, total, drawdown.alias("below_peak"))


def find_streaks(daily: DataFrame, condition: Column, min_bars: int) -> DataFrame:
    """Find each ticker's maximal runs of ``min_bars`` or more bars that satisfy ``condition``."""
    bars = daily.select(
        *BAR_KEY,
        "close",
        "i_entered_money",
        condition.alias("hit"),
        count_if(~condition).over(cumulative_window()).alias("misses"),
        isnull(lead("date").over(date_asc_window())).alias("newest"),
    )
    streaks = (
        bars.filter("hit")
        .groupBy("ticker", "misses")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("bars"),
            F.sum("i_entered_money").alias("entered_money"),
            price_ratio(max_by("close", "date"), min_by("close", "date")).alias(
                "price_ratio"
            ),
            bool_or("newest").alias("ongoing"),
        )
    )
    return streaks.filter(col("bars") >= min_bars).drop("misses")


def smoothed_power(
    daily: DataFrame,
    fast_span: int = WEEK_SESSIONS,
    slow_span: int = TWO_MONTH_SESSIONS,
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of buyer power, and crossovers.

    An EMA depends on its own previous value, which a window frame cannot express, so each ticker's
    series is collected into an array of one value per date and scanned.
    """
    alphas = {"fast": 2 / (fast_span + 1), "slow": 2 / (slow_span + 1)}

    def update_emas(emas: Column, power: Column) -> Column:
        return struct(
            *(
                (emas[name] + alpha * (power - emas[name])).alias(name)
                for name, alpha in alphas.items()
            )
        )

    def is_fast_above_slow(emas: Column) -> Column:
        return emas["fast"] - emas["slow"] > _CROSSOVER_TOLERANCE

    def build_row(emas: Column, index: Column) -> Column:
        is_above = is_fast_above_slow(emas)
        was_above = is_fast_above_slow(get("averages", index - 1))
        return struct(
            get("bars", index)["date"].alias("date"),
            *(emas[name].alias(name) for name in alphas),
            when(is_above & ~was_above, "up")
            .when(was_above & ~is_above, "down")
            .alias("crossing"),
        )

    bar = struct("date", col("i_buy_pow").cast("double").alias("power"))
    initial = col("powers")[0]
    ema_series = array_scan(
        col("powers"),
        struct(initial, initial),
        update_emas,
        "struct<fast: double, slow: double>",
    )
    return (
        daily.filter(isnotnull("i_buy_pow"))
        .groupBy("ticker")
        .agg(sort_array(collect_list(bar)).alias("bars"))
        .withColumn("powers", col("bars.power"))
        .select("ticker", "bars", evaluate_once(averages=ema_series))
        .select("ticker", inline(transform("averages", build_row)))
    )

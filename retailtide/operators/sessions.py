"""Per-ticker session summaries. Tickers with many ticks are aggregated map-side."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    median,
    row_number,
    to_date,
    try_subtract,
    when,
)

from retailtide.functions.aggregates import first_non_null, last_non_null, ohlc
from retailtide.functions.clock import (
    SECONDS_PER_HALF_HOUR,
    SECONDS_PER_MINUTE,
    second_of_day,
    interval_since_midnight,
    format_time_label,
    truncate_time,
)
from retailtide.functions.jalali import to_jalali
from retailtide.functions.numbers import safe_ratio, safe_downcast
from retailtide.operators.bars import (
    TWO_MONTH_SESSIONS,
    get_latest_sessions,
    filter_to_lookback,
    date_desc_window,
    with_incremental_average_volume,
)
from retailtide.operators.skew import (
    is_broadcastable,
    lookup_join,
    split_by_density,
    estimate_task_count,
)
from retailtide.schemas import BAR_KEY, FLOW_VALUE_COLUMNS, TICK_KEY
from retailtide.sources.scratch import materialize
from retailtide.sources.store import Dates

# Reads the ticks for the given dates, letting a date-partitioned source avoid a full scan.
TickReader = Callable[[Dates], DataFrame]


def with_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("date", to_date("ts"))


def get_closing_ticks(
    ticks: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Return the latest tick per key and period, without a shuffle if partitioned by ``keys``."""
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy("ts"))
    flagged = ticks.withColumn("_closing", ~next_period.eqNullSafe(col(period_col)))
    return flagged.filter("_closing").drop("_closing")


def ticker_sessions(ticks: DataFrame) -> DataFrame:
    """Return the tick count, first and last timestamps, and recency rank per ticker and date."""
    sessions = (
        with_date(ticks)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("ticks"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return sessions.select(
        *BAR_KEY,
        to_jalali(col("date")).alias("jalali_date"),
        "ticks",
        "first_ts",
        "last_ts",
        row_number().over(date_desc_window()).alias("recency"),
    )


def get_latest_session_ticks(
    ticks: DataFrame, read_ticks: TickReader | None = None
) -> DataFrame:
    """Return all ticks from each ticker's own latest date.

    The dates come from a scan of the key columns; with ``read_ticks``, full rows are read only for
    those dates. Every tick on the market's latest date qualifies, so when there are too many
    tickers to broadcast, only older ticks are joined, and only against the few inactive tickers.
    """
    latest_keys = ticks.groupBy("ticker").agg(to_date(F.max("ts")).alias("date"))
    if read_ticks is None and is_broadcastable(latest_keys):
        return (
            with_date(ticks)
            .join(broadcast(latest_keys), list(BAR_KEY), "left_semi")
            .drop("date")
        )
    read_ticks = read_ticks or (
        lambda dates: ticks.filter(to_date("ts").isin(list(dates)))
    )
    latest_keys = materialize(latest_keys)
    dates = _collect_distinct_dates(latest_keys)
    older_ticks = with_date(read_ticks(dates[:-1]))
    inactive_keys = latest_keys.filter(col("date").isin(dates[:-1]))
    inactive_ticks = lookup_join(
        older_ticks, inactive_keys, BAR_KEY, "left_semi", "ts"
    ).drop("date")
    return read_ticks(dates[-1:]).unionByName(inactive_ticks)


def intraday_series(
    ticks: DataFrame, read_ticks: TickReader | None = None
) -> DataFrame:
    """Return price and flow per tick for each ticker's latest session, with a ``minute`` column."""
    minute = truncate_time(col("ts"), SECONDS_PER_MINUTE).alias("minute")
    return get_latest_session_ticks(ticks, read_ticks).select(
        *TICK_KEY, minute, "last_price", *FLOW_VALUE_COLUMNS
    )


def intraday_bars(ticks: DataFrame, seconds: int = SECONDS_PER_HALF_HOUR) -> DataFrame:
    """Resample irregular ticks into bars with OHLC prices, buyer power and traded volume.

    Dense sessions are pre-aggregated before the shuffle. Sparse sessions would barely shrink, so
    their ticks are shuffled once and a single sort serves both the bars and the traded volume.
    """
    date = to_date("bar_start")
    bucketed = ticks.withColumn("bar_start", truncate_time(col("ts"), seconds))
    bucketed = bucketed.withColumn("date", date)
    sparse, dense, num_partitions = split_by_density(
        bucketed, BAR_KEY, ["ticker", "bar_start"]
    )
    sparse_bars = _build_bars_without_shuffle(
        _repartition_by_keys(sparse, BAR_KEY, num_partitions)
    )
    dense_bars = dense.groupBy("ticker", "bar_start").agg(
        count("*").alias("ticks"),
        *ohlc("last_price"),
        last_non_null("i_buy_pow").alias("power"),
        last_non_null("volume").alias("total_volume"),
    )
    return _with_traded_volume(sparse_bars).unionByName(
        _with_traded_volume(dense_bars.withColumn("date", date))
    )


def time_of_day_profile(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each ticker's median buyer power and mean cumulative volume share per half hour.

    Only the latest tick in each half hour is used, so the median is over one value per date.
    Ticks and bars are co-partitioned in one shuffle by ticker, which all later steps reuse. Dense
    tickers are first reduced to their latest tick per half hour to avoid skew.
    """
    bucketed = ticks.withColumn(
        "start", truncate_time(col("ts"), SECONDS_PER_HALF_HOUR)
    )
    sparse, dense, num_partitions = split_by_density(
        bucketed, ["ticker"], ["ticker", "start"]
    )
    downsampled = dense.groupBy("ticker", "start").agg(
        *(max_by(name, "ts").alias(name) for name in ("ts", "i_buy_pow", "volume"))
    )
    readings = sparse.select(*downsampled.columns).unionByName(downsampled)
    readings = readings.withColumnsRenamed({"i_buy_pow": "power", "volume": "so_far"})
    daily_volumes = daily.filter(col("volume") > 0).select(*BAR_KEY, "volume")
    num_partitions += estimate_task_count(daily.sparkSession, daily.count())
    return (
        _get_closing_readings_with_volume(
            with_date(readings), daily_volumes, num_partitions
        )
        .groupBy("ticker", format_time_label(col("start")).alias("slot"))
        .agg(
            count("*").alias("sessions"),
            median(col("power").cast("double")).alias("median_power"),
            avg(safe_ratio(col("so_far"), col("volume"))).alias("volume_share"),
        )
    )


def volume_pace(
    quotes: DataFrame, read_ticks: TickReader, daily: DataFrame
) -> DataFrame:
    """Compute each ticker's volume in one snapshot relative to its expected volume by that time.

    Expected volume is the average daily volume times the average share traded by that time, both
    over the ticker's 42 bars before the snapshot date. A session's share comes from its last tick
    with a non-null volume at or before the snapshot's time of day.
    """
    snapshot = quotes.select(
        *BAR_KEY, "ts", safe_downcast(col("volume"), "bigint").alias("volume")
    )
    snapshot = materialize(snapshot)
    snapshot_date, cutoff_second = snapshot.agg(
        F.max("date"), F.max(second_of_day(col("ts")))
    ).first()
    prior_bars = daily.filter(col("date") < snapshot_date).select(*BAR_KEY, "volume")
    prior_bars = filter_to_lookback(prior_bars, snapshot, TWO_MONTH_SESSIONS).join(
        snapshot, "ticker", "left_semi"
    )
    bars = materialize(get_latest_sessions(prior_bars, TWO_MONTH_SESSIONS))

    within_cutoff = interval_since_midnight(col("ts")) <= lit(cutoff_second).cast(
        "int"
    ).cast("interval second")
    grouped_ticks = with_date(
        read_ticks(_collect_distinct_dates(bars)).filter(within_cutoff)
    ).groupBy(*BAR_KEY)
    session_volumes = grouped_ticks.agg(last_non_null("volume").alias("so_far")).join(
        bars, list(BAR_KEY)
    )
    avg_shares = (
        session_volumes.filter(col("volume") > 0)
        .groupBy("ticker")
        .agg(avg(safe_ratio(col("so_far"), col("volume"))).alias("volume_share"))
    )
    expected_volume = col("average_volume") * col("volume_share")
    pace = safe_ratio(col("volume"), expected_volume).alias("pace")
    joined = with_incremental_average_volume(snapshot, bars).join(
        avg_shares, "ticker", "left"
    )
    return joined.select(*TICK_KEY, "volume", "average_volume", "volume_share", pace)


def provisional_bars(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Build bars from ticks for sessions with no daily bar. High and low cover polled prices only."""
    closing_cols = (
        "last_percent",
        "volume",
        *FLOW_VALUE_COLUMNS,
        "i_buy_ratio",
        "i_sell_ratio",
    )
    sessions = (
        with_date(ticks)
        .groupBy(*BAR_KEY)
        .agg(
            F.max("ts").alias("last_ts"),
            first_non_null("last_price").alias("open"),
            F.max("last_price").alias("high"),
            F.min("last_price").alias("low"),
            last_non_null("last_price").alias("last"),
            *(last_non_null(name).alias(name) for name in closing_cols),
        )
    )
    return sessions.join(daily, list(BAR_KEY), "left_anti")


def tick_daily_reconciliation(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the sessions within the ticks' date range where ticks and daily bars disagree."""
    sessions = (
        with_date(ticks)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("ticks"),
            F.max("volume").alias("tick_volume"),
            F.max("last_price").alias("highest"),
            F.min("last_price").alias("lowest"),
        )
    )
    date_range = ticks.agg(array(to_date(F.min("ts")), to_date(F.max("ts")))).scalar()
    bars = daily.filter(col("date").between(date_range[0], date_range[1])).select(
        *BAR_KEY,
        "high",
        "low",
        col("volume").alias("bar_volume"),
        lit(True).alias("has_bar"),
    )
    price_out_of_range = (col("highest") > col("high")) | (col("lowest") < col("low"))
    mismatch_reason = (
        when(isnull("has_bar"), "no_bar")
        .when(isnull("ticks"), "no_ticks")
        .when(col("tick_volume") > col("bar_volume"), "bar_behind")
        .when(price_out_of_range, "price_outside")
    )
    joined = sessions.join(bars, list(BAR_KEY), "full").withColumn(
        "problem", mismatch_reason
    )
    mismatches = joined.filter(isnotnull("problem")).fillna({"ticks": 0})
    return mismatches.select(*BAR_KEY, "problem", "ticks", "tick_volume", "bar_volume")


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` into ``num_partitions`` or the default parallelism, if larger."""
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _build_bars_without_shuffle(ticks: DataFrame) -> DataFrame:
    """Build bars from session-partitioned ticks, using running aggregates at each closing tick.

    A ``groupBy`` would give the same result but hold two hash tables alongside the session sort.
    """
    keys = (*BAR_KEY, "bar_start")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggs = {
        "ticks": count("*"),
        "open": first_non_null("last_price"),
        "high": F.max("last_price"),
        "low": F.min("last_price"),
        "close": last("last_price", ignorenulls=True),
        "power": last("i_buy_pow", ignorenulls=True),
        "total_volume": last("volume", ignorenulls=True),
    }
    running_values = ticks.withColumns(
        {name: agg.over(running_window) for name, agg in aggs.items()}
    )
    return get_closing_ticks(running_values, keys, "bar_start").select(*keys, *aggs)


def _with_traded_volume(bars: DataFrame) -> DataFrame:
    """Add ``traded``, each bar's change in cumulative session volume, and drop ``date``."""
    session_window = Window.partitionBy(*BAR_KEY).orderBy("bar_start")
    preceding_window = session_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_total = coalesce(
        last("total_volume", ignorenulls=True).over(preceding_window), lit(0)
    )
    return bars.withColumn("traded", try_subtract("total_volume", previous_total)).drop(
        "date"
    )


def _get_closing_readings_with_volume(
    readings: DataFrame, daily_volumes: DataFrame, num_partitions: int
) -> DataFrame:
    """Left join each period's latest reading to its session's volume, partitioned by ticker.

    Uses a union and a window, because joining on ticker and date would reshuffle both sides.
    """
    combined = readings.unionByName(daily_volumes.dropna(), allowMissingColumns=True)
    combined = _repartition_by_keys(combined, ["ticker"], num_partitions)
    session_window = Window.partitionBy(*BAR_KEY).orderBy("ts")
    full_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    enriched = combined.withColumn("volume", collect_list("volume").over(full_window))
    closing_readings = get_closing_ticks(enriched, BAR_KEY, "start").filter(
        isnotnull("ts")
    )
    return closing_readings.withColumn("volume", explode_outer("volume"))


def _collect_distinct_dates(df: DataFrame) -> list:
    """Collect the distinct dates in ascending order. One row per date is safe for the driver."""
    return sorted(row.date for row in df.select("date").distinct().collect())

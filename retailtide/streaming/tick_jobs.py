"""Streaming jobs that aggregate stored ticks. Results do not depend on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, max_by, min_by

from retailtide.functions.aggregates import OHLC, group_flow_aggregates
from retailtide.functions.clock import SECONDS_PER_HALF_HOUR, truncate_time
from retailtide.operators.histories import get_partition_dates, upsert
from retailtide.operators.lists import EXCLUDED_LIST, exclude_tickers, get_list_tickers
from retailtide.operators.screens import STRONG_POWER
from retailtide.operators.sessions import get_closing_ticks, with_date
from retailtide.operators.skew import split_by_density
from retailtide.schemas import BAR_KEY, FLOW_VALUE_COLUMNS, TICK_HISTORY, Table
from retailtide.sources.scratch import materialize
from retailtide.sources.store import Load
from retailtide.streaming.memory import StateUpdate, define_state_table, update_state
from retailtide.streaming.runner import StreamJob

LATEST_TICKS = Table(
    "latest_ticks", {**TICK_HISTORY.columns, "ticks_seen": "bigint"}, ("ticker",)
)

LIVE_POWER_CANDLES = Table(
    "live_power_candles",
    {"ticker": "string", "date": "date"}
    | dict.fromkeys(OHLC, "float")
    | {
        "observations": "bigint",
        "open_ts": "timestamp_ntz",
        "close_ts": "timestamp_ntz",
    },
    key=BAR_KEY,
    dated_by="date",
)

FLOW_WINDOWS = Table(
    "flow_windows",
    {
        "window_start": "timestamp_ntz",
        "tickers": "bigint",
        "strong_tickers": "bigint",
        "i_buy_pow": "double",
        "i_buy_per_capita": "double",
        "i_sell_per_capita": "double",
        "i_entered_money": "bigint",
    },
    key=("window_start",),
)

_WINDOW_TICK_STATE = define_state_table(
    "ticks_seen_for_windows",
    {"window_start": "timestamp_ntz", "ticker": "string", "ts": "timestamp_ntz"}
    | FLOW_VALUE_COLUMNS,
    "window_start",
)


def latest_tick_job() -> StreamJob:
    """Build a job that maintains the latest tick and the tick count for each ticker."""

    def prepare(ticks_df: DataFrame) -> DataFrame:
        return ticks_df.withColumn("ticks_seen", lit(1))

    def apply(load: Load, ticks_df: DataFrame) -> None:
        latest_cols = (
            max_by(name, "ts").alias(name)
            for name in TICK_HISTORY.columns
            if name != "ticker"
        )
        by_ticker = load.read(LATEST_TICKS).unionByName(ticks_df).groupBy("ticker")
        load.replace(
            LATEST_TICKS,
            by_ticker.agg(*latest_cols, F.sum("ticks_seen").alias("ticks_seen")),
        )

    return StreamJob("latest_ticks", TICK_HISTORY, apply, prepare)


def power_candle_job() -> StreamJob:
    """Build a job that maintains each session's buyer-power candle.

    Candles store their open and close timestamps so that a late tick can update either value.
    """

    def prepare(ticks_df: DataFrame) -> DataFrame:
        return with_date(ticks_df.filter(isnotnull("i_buy_pow"))).select(
            *BAR_KEY,
            *(col("i_buy_pow").alias(name) for name in OHLC),
            lit(1).alias("observations"),
            col("ts").alias("open_ts"),
            col("ts").alias("close_ts"),
        )

    def merge_candles(candles_df: DataFrame) -> DataFrame:
        return candles_df.groupBy(*BAR_KEY).agg(
            min_by("open", "open_ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "close_ts").alias("close"),
            F.sum("observations").alias("observations"),
            F.min("open_ts").alias("open_ts"),
            F.max("close_ts").alias("close_ts"),
        )

    def apply(load: Load, partial_candles_df: DataFrame) -> None:
        incoming_df = materialize(merge_candles(partial_candles_df))
        dates = get_partition_dates(incoming_df, LIVE_POWER_CANDLES)
        existing_df = load.read(LIVE_POWER_CANDLES, dates)
        load.replace(
            LIVE_POWER_CANDLES,
            merge_candles(existing_df.unionByName(incoming_df)),
            dates,
        )

    return StreamJob("power_candles", TICK_HISTORY, apply, prepare)


def flow_window_job(ticker_lists_df: DataFrame) -> StreamJob:
    """Build a job that aggregates market flow per 30-minute window from each ticker's latest tick."""
    key_cols = ("window_start", "ticker")

    def prepare(ticks_df: DataFrame) -> DataFrame:
        window_start = truncate_time(col("ts"), SECONDS_PER_HALF_HOUR).alias(
            "window_start"
        )
        return ticks_df.select(window_start, "ticker", "ts", *FLOW_VALUE_COLUMNS)

    def get_latest_ticks(ticks_df: DataFrame) -> DataFrame:
        latest_cols = (
            max_by(name, "ts").alias(name) for name in ("ts", *FLOW_VALUE_COLUMNS)
        )
        return ticks_df.groupBy(*key_cols).agg(*latest_cols)

    def merge_with_state(state_update: StateUpdate) -> DataFrame:
        """Merge only windows with earlier state; the batch is already unique by window and ticker."""
        window_start = col("window_start")
        # Safe to collect: one value per half hour. Casting to string avoids time zone conversion.
        existing_windows = (
            state_update.earlier.select(window_start)
            .distinct()
            .select(window_start.cast("string"))
            .collect()
        )
        has_state = window_start.isin(
            [lit(ts_str).cast("timestamp_ntz") for ts_str, in existing_windows]
        )
        return get_latest_ticks(state_update.so_far.filter(has_state)).unionByName(
            state_update.arrived.filter(~has_state)
        )

    def apply(load: Load, ticks_df: DataFrame) -> None:
        sparse_df, dense_df, num_partitions = split_by_density(
            ticks_df, key_cols, key_cols
        )
        eligible_df = exclude_tickers(
            sparse_df.unionByName(get_latest_ticks(dense_df)),
            get_list_tickers(ticker_lists_df, EXCLUDED_LIST),
        )
        # Range partitioning keeps each date in few files and splits skewed windows, so the write
        # can reuse this shuffle.
        closing_df = get_closing_ticks(
            eligible_df.repartitionByRange(num_partitions, *key_cols),
            key_cols,
            "window_start",
        )
        state_update = update_state(
            load, _WINDOW_TICK_STATE, closing_df, rebalance=False
        )
        strong_count = count_if(col("i_buy_pow") >= STRONG_POWER).alias(
            "strong_tickers"
        )
        flow_df = (
            merge_with_state(state_update)
            .groupBy("window_start")
            .agg(*group_flow_aggregates(), strong_count)
        )
        upsert(load, FLOW_WINDOWS, flow_df, replacing=state_update.times)

    return StreamJob("flow_windows", TICK_HISTORY, apply, prepare)

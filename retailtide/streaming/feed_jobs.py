"""Streaming jobs that consume the raw feed.

A snapshot may span several batches, and later rows may duplicate or conflict with earlier ones.
Jobs that need complete snapshots keep past quotes as state and reprocess a snapshot whenever a
batch adds to it. In history tables shared with batch loads, they update only the rows they wrote.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from retailtide.operators.cleaning import (
    DEFAULT_RULES,
    drop_conflicting_quotes,
    get_closing_snapshots,
    exclude_instruments,
    reconcile_quotes,
    get_rejected_snapshots,
    filter_session_hours,
    type_snapshots,
    with_key_validation,
)
from retailtide.operators.group_flow import group_rows
from retailtide.operators.histories import (
    get_partition_dates,
    read_stored_range,
    upsert,
    delete_rows,
)
from retailtide.operators.keys import get_new_rows
from retailtide.operators.rows import build_daily_rows, build_tick_rows
from retailtide.operators.screens import confirm_before_session, get_screen_candidates
from retailtide.operators.skew import lookup_join, measured
from retailtide.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BASKET_HISTORY,
    FEED_COLUMNS,
    FEED_FILES,
    MARKET_SNAPSHOTS,
    REJECTED_LINES,
    REJECTED_SNAPSHOTS,
    TICK_HISTORY,
    TICK_KEY,
    TYPED_FEED_COLUMNS,
    Table,
)
from retailtide.session import run_concurrently
from retailtide.sources.feed_files import parse_feed_files
from retailtide.sources.scratch import materialize
from retailtide.sources.store import Load
from retailtide.streaming.memory import StateUpdate, define_state_table, update_state
from retailtide.streaming.runner import StreamJob, with_file_placeholders

LIVE_BARS = Table(
    "live_bars",
    {"ticker": "string", "date": "date"} | BAR_VALUE_COLUMNS,
    BAR_KEY,
    "date",
)

SCREEN_ALERTS = Table(
    "screen_alerts",
    {
        "date": "date",
        "screen": "string",
        "ticker": "string",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "peak_power": "double",
    },
    key=("date", "screen", "ticker"),
    dated_by="date",
)

LANDED_FEED = Table(
    "landed_feed", {"file_id": "bigint", "line_no": "int"} | FEED_COLUMNS
)

FILE_LEDGER = Table(
    "file_ledger",
    dict.fromkeys(("file_id", "lines", "malformed", "bad_keys", "loaded"), "bigint")
    | {"newest_ts": "timestamp_ntz"},
    key=("file_id",),
)

# A quote's raw row and duplicate count are read back only if a later row conflicts with it.
_RAW_ROW_COLUMNS = {"raw": f"struct<{MARKET_SNAPSHOTS.schema}>", "copies": "bigint"}
_TICK_QUOTE_STATE = define_state_table(
    "quotes_seen_for_ticks", TYPED_FEED_COLUMNS | _RAW_ROW_COLUMNS, "ts"
)
_STREAMED_TICK_KEYS = Table(
    "ticks_streamed", {"ticker": "string", "ts": "timestamp_ntz"}, TICK_KEY, "ts"
)
_STREAMED_GROUP_KEYS = Table(
    "group_rows_streamed",
    {"basket": "string", "ts": "timestamp_ntz"},
    BASKET_HISTORY.key,
)
_GROUP_QUOTE_STATE = define_state_table(
    "quotes_seen_for_groups", TYPED_FEED_COLUMNS, "ts"
)
_LATEST_SNAPSHOTS = Table("last_snapshots", TYPED_FEED_COLUMNS, dated_by="date")
_COPIES_PER_CHUNK = 10_000


def tick_job() -> StreamJob:
    """Build a job that appends a tick per new quote and retracts it if a later quote conflicts.

    All conflicting rows are quarantined, including those from earlier batches. Ticks stored before
    this stream first saw their key are preserved.
    """

    def apply(load: Load, raw: DataFrame) -> None:
        deduped_df = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
        deduped_df = deduped_df.withColumn("raw", struct(*MARKET_SNAPSHOTS.columns))
        state_update = update_state(
            load, _TICK_QUOTE_STATE, _get_eligible_rows(deduped_df, *_RAW_ROW_COLUMNS)
        )
        changes_df = materialize(_get_changed_keys(load, state_update))
        ticks_df = build_tick_rows(changes_df.filter(~col("differs")))
        conflicts_df = measured(
            changes_df.filter("differs").select(*TICK_KEY, "agreed_before", "own")
        )
        invalidated_df = conflicts_df.filter("agreed_before")

        def append_ticks(table: Table) -> None:
            load.note_span(table, load.append(table, ticks_df), state_update.span)

        def update_history() -> None:
            delete_rows(load, TICK_HISTORY, invalidated_df.filter("own"))
            append_ticks(TICK_HISTORY)

        def quarantine_rejected() -> None:
            rejected_df = get_rejected_snapshots(raw, conflicts_df.select(*TICK_KEY))
            previous_df = state_update.earlier.join(
                invalidated_df, [*TICK_KEY], "left_semi"
            )
            load.append(
                REJECTED_SNAPSHOTS,
                rejected_df.unionByName(_to_rejected_conflicts(previous_df)),
            )

        run_concurrently(
            load.spark,
            update_history,
            lambda: append_ticks(_STREAMED_TICK_KEYS),
            quarantine_rejected,
        )

    return StreamJob("ticks", MARKET_SNAPSHOTS, apply)


def group_flow_job(ticker_lists_df: DataFrame) -> StreamJob:
    """Build a job that recomputes market and large-cap flow as more of a snapshot arrives.

    Rows stored before this stream first produced their key are preserved.
    """
    key_cols = list(BASKET_HISTORY.key)

    def apply(load: Load, eligible_df: DataFrame) -> None:
        state_update = update_state(load, _GROUP_QUOTE_STATE, eligible_df.distinct())
        quotes_df = filter_session_hours(
            drop_conflicting_quotes(reconcile_quotes(state_update.so_far))
        )
        stale_keys_df = load.read(_STREAMED_GROUP_KEYS).join(
            state_update.times, "ts", "left_semi"
        )
        retained_df = load.read(BASKET_HISTORY).join(
            stale_keys_df, key_cols, "left_anti"
        )
        new_df = materialize(
            get_new_rows(
                group_rows(quotes_df, ticker_lists_df), retained_df, key_cols, "skip"
            )
        )
        run_concurrently(
            load.spark,
            lambda: load.replace(
                BASKET_HISTORY, retained_df.unionByName(new_df).hint("rebalance")
            ),
            lambda: upsert(
                load,
                _STREAMED_GROUP_KEYS,
                new_df.select(*key_cols),
                replacing=state_update.times,
            ),
        )

    return StreamJob("group_flow", MARKET_SNAPSHOTS, apply, _get_eligible_rows)


def daily_bar_job() -> StreamJob:
    """Build a job that recomputes each date's bars from its latest snapshot."""

    def apply(load: Load, raw: DataFrame) -> None:
        typed_df = type_snapshots(get_closing_snapshots(raw))
        incoming_df = materialize(typed_df.filter(isnotnull("ts")).distinct())
        dates = get_partition_dates(incoming_df, _LATEST_SNAPSHOTS)
        combined_df = load.read(_LATEST_SNAPSHOTS, dates).unionByName(incoming_df)
        # Safe to broadcast: there is only one row per date.
        latest_ts_df = broadcast(
            combined_df.groupBy("date").agg(F.max("ts").alias("ts"))
        )
        write_result = load.replace(
            _LATEST_SNAPSHOTS, combined_df.join(latest_ts_df, "ts", "left_semi"), dates
        )
        quotes_df = filter_session_hours(
            drop_conflicting_quotes(reconcile_quotes(write_result.rows))
        )
        load.replace(LIVE_BARS, build_daily_rows(quotes_df), dates)

    return StreamJob("daily_bars", MARKET_SNAPSHOTS, apply)


def screen_alert_job(daily_df: DataFrame) -> StreamJob:
    """Build a job that maintains one alert per date, screen and ticker.

    Rows are evaluated independently, and alerts are never retracted.
    """

    def prepare(raw: DataFrame) -> DataFrame:
        return get_screen_candidates(_get_eligible_rows(raw)).select(
            *SCREEN_ALERTS.key,
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            col("i_buy_pow").alias("peak_power"),
        )

    def merge_alerts(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.groupBy(*SCREEN_ALERTS.key).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("peak_power").alias("peak_power"),
        )

    def apply(load: Load, candidates_df: DataFrame) -> None:
        candidates_df = materialize(merge_alerts(candidates_df))
        dates = get_partition_dates(candidates_df, SCREEN_ALERTS)
        alerts_df = confirm_before_session(candidates_df, daily_df).drop("hits")
        existing_df = load.read(SCREEN_ALERTS, dates)
        load.replace(
            SCREEN_ALERTS, merge_alerts(existing_df.unionByName(alerts_df)), dates
        )

    return StreamJob("screen_alerts", MARKET_SNAPSHOTS, apply, prepare)


def feed_file_job() -> StreamJob:
    """Build a job that parses new files into the feed table and records counts in the ledger."""

    def prepare(files_df: DataFrame) -> DataFrame:
        return with_file_placeholders(parse_feed_files(files_df), files_df)

    def apply(load: Load, lines_df: DataFrame) -> None:
        reason = when(col("malformed"), "malformed").when(
            ~col("malformed"), col("reason")
        )
        lines_df = materialize(
            with_key_validation(lines_df).withColumn("reason", reason)
        )
        is_valid = isnotnull("line_no") & isnull("reason")
        ledger_df = lines_df.groupBy("file_id").agg(
            count("line_no").alias("lines"),
            count_if("malformed").alias("malformed"),
            count_if(col("reason") != "malformed").alias("bad_keys"),
            count_if(is_valid).alias("loaded"),
            F.max(when(is_valid, col("_ts"))).alias("newest_ts"),
        )
        run_concurrently(
            load.spark,
            lambda: load.append(LANDED_FEED, lines_df.filter(is_valid)),
            lambda: load.append(REJECTED_LINES, lines_df.filter(isnotnull("reason"))),
            lambda: load.append(FILE_LEDGER, ledger_df),
        )

    return StreamJob("feed_files", FEED_FILES, apply, prepare)


def _get_eligible_rows(raw: DataFrame, *kept: str) -> DataFrame:
    return exclude_instruments(type_snapshots(raw, *kept))


def _get_changed_keys(load: Load, state_update: StateUpdate) -> DataFrame:
    """Return keys at the batch's timestamps that conflict (``differs``) or produce a new tick.

    ``agreed_before`` is null if there are no earlier quotes, and ``own`` is true if this stream
    wrote the tick. Quotes and stored keys are unioned and aggregated together to avoid another join.
    """

    def read_keys(table: Table) -> DataFrame:
        df = read_stored_range(load, table, state_update.dates, state_update.span)
        return df.select(*TICK_KEY, lit(table is _STREAMED_TICK_KEYS).alias("own"))

    quote = struct(
        *(name for name in TYPED_FEED_COLUMNS if name not in TICK_KEY)
    ).alias("quote")
    stored_keys_df = read_keys(TICK_HISTORY).unionByName(read_keys(_STREAMED_TICK_KEYS))
    combined_df = (
        state_update.arrived.select(*TICK_KEY, quote)
        .unionByName(
            state_update.earlier.select(*TICK_KEY, quote, lit(True).alias("earlier")),
            True,
        )
        .unionByName(
            lookup_join(
                stored_keys_df, state_update.times, ["ts"], "left_semi", "ticker"
            ),
            True,
        )
    )
    previous_quote = when(col("earlier"), col("quote"))
    keys_df = combined_df.groupBy(*TICK_KEY).agg(
        F.min("quote").alias("quote"),
        (F.min("quote") != F.max("quote")).alias("differs"),
        (F.min(previous_quote) == F.max(previous_quote)).alias("agreed_before"),
        F.max("own").alias("own"),
    )
    is_new_tick = isnull("agreed_before") & isnull("own") & DEFAULT_RULES.in_session()
    return (
        keys_df.select("*", "quote.*")
        .drop("quote")
        .filter(col("differs") | is_new_tick)
    )


def _to_rejected_conflicts(quotes_df: DataFrame) -> DataFrame:
    """Expand quotes from the state table into rejected raw rows, one per original occurrence."""
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_CHUNK))
    chunk_end = least(col("first") + _COPIES_PER_CHUNK, "copies") - 1
    exploded_df = quotes_df.withColumn("first", explode(chunk_starts))
    exploded_df = exploded_df.withColumn("copy", explode(sequence("first", chunk_end)))
    return exploded_df.select("raw.*", lit("conflict").alias("reason"))

"""Write to the history tables, reading and rewriting only the affected date partitions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    try_sum,
    when,
    xxhash64,
)

from retailtide.operators.bars import date_desc_window, with_incremental_average_volume
from retailtide.operators.cleaning import get_latest_snapshot, type_snapshots
from retailtide.operators.group_flow import MARKET_BASKET
from retailtide.operators.keys import get_new_rows
from retailtide.operators.lists import LARGE_CAP_LIST
from retailtide.operators.sessions import with_date
from retailtide.operators.skew import lookup_join, measured
from retailtide.schemas import (
    BAR_KEY,
    BASKET_HISTORY,
    CURRENT_MARKET,
    DAILY_HISTORY,
    TICK_ARCHIVE,
    TICK_HISTORY,
    Table,
)
from retailtide.session import run_concurrently
from retailtide.sources.scratch import materialize
from retailtide.sources.store import Dates, Load, TimeSpan, Store, Version

_MAX_IN_FILTER_VALUES = 1000


def get_partition_dates(df: DataFrame, table: Table) -> set[datetime.date] | None:
    """Return the partition dates of ``df``. Collecting them is safe, as there is one per day.

    Returns ``None``, meaning the whole table, if the table is not partitioned by date.
    """
    if table.dated_by is None:
        return None
    return {date for date, in df.select(to_date(table.dated_by)).distinct().collect()}


def get_dates_and_span(
    df: DataFrame, table: Table
) -> tuple[Dates | None, TimeSpan | None]:
    """Return the partition dates of ``df`` and its time span, which is ``None`` if it is empty."""
    time_col = table.dated_by
    if time_col is None:
        return None, None
    bounds = F.min(time_col).cast("string"), F.max(time_col).cast("string")
    dates, starts, ends = (
        df.groupBy(to_date(time_col)).agg(*bounds).toArrow().to_pydict().values()
    )
    return dates, (min(starts), max(ends)) if dates else None


def read_stored_range(
    version: Version, table: Table, dates: Dates | None, span: TimeSpan | None
) -> DataFrame:
    """Read the stored rows for the given partition dates and time span."""
    df = version.read(table, dates, span)
    return df.filter(col(table.dated_by).between(*span)) if span else df


def read_overlapping_rows(version: Version, table: Table, df: DataFrame) -> DataFrame:
    """Read the stored rows that could share a key with ``df``, based on its dates and time span."""
    if not version.holds(table):
        return version.read(table)
    return read_stored_range(version, table, *get_dates_and_span(df, table))


def append_new_rows(
    load: Load, table: Table, df: DataFrame, on_duplicate: str = "error"
) -> DataFrame:
    """Append rows, enforcing the table's unique key, and return them as read back from storage."""
    dates, span = get_dates_and_span(df, table) if load.holds(table) else (None, None)
    existing = read_stored_range(load, table, dates, span)
    write_result = load.append(
        table, get_new_rows(df, existing, table.key, on_duplicate)
    )
    load.note_span(table, write_result, span)
    return write_result.rows


def append_ticks(
    load: Load, ticks: DataFrame, on_duplicate: str = "error"
) -> DataFrame:
    return append_new_rows(load, TICK_HISTORY, ticks, on_duplicate)


def append_basket_flow(
    load: Load, basket_flow: DataFrame, on_duplicate: str = "error"
) -> DataFrame:
    return append_new_rows(load, BASKET_HISTORY, basket_flow, on_duplicate)


def append_daily(load: Load, bars: DataFrame, on_duplicate: str = "error") -> DataFrame:
    """Append bars with their average volume. Late-arriving bars do not update later averages."""
    existing = read_overlapping_rows(load, DAILY_HISTORY, bars)
    new_bars = measured(get_new_rows(bars, existing, DAILY_HISTORY.key, on_duplicate))
    return load.append(
        DAILY_HISTORY,
        with_incremental_average_volume(new_bars, load.read(DAILY_HISTORY)),
    ).rows


def upsert(
    load: Load, table: Table, updates: DataFrame, replacing: DataFrame | None = None
) -> None:
    """Insert ``updates``, replacing stored rows that have the same key.

    If ``replacing`` is given, all stored rows that match it on its columns are replaced instead.
    """
    replacing = updates.select(*table.key) if replacing is None else replacing
    dates = get_partition_dates(replacing, table)
    unchanged = load.read(table, dates).join(replacing, replacing.columns, "left_anti")
    merged = unchanged.unionByName(updates)
    load.replace(table, merged if table.dated_by else merged.hint("rebalance"), dates)


def delete_rows(load: Load, table: Table, df: DataFrame) -> None:
    """Delete rows by key from a date-partitioned table.

    Only the directories that could contain those rows are rewritten.
    """
    delete_keys = df.select(*table.key)
    dates, span = get_dates_and_span(delete_keys, table)
    if dates:
        remaining = load.read(table, dates, span).join(
            delete_keys, delete_keys.columns, "left_anti"
        )
        write_result = load.replace(table, remaining, dates, span)
        load.note_span(
            table, write_result, get_dates_and_span(write_result.rows, table)[1]
        )


def quarantine_rows(load: Load, table: Table, rejected: DataFrame) -> None:
    """Quarantine rejected rows, including duplicates, unless an earlier run already did.

    The quarantine table is not read if there are no rejected rows, and is never shuffled in full.
    """
    if not load.holds(table):
        load.append(table, rejected)
        return
    rejected = materialize(rejected)
    source_col = next(
        name for name in ("file_id", "download", "jalali_date") if name in table.columns
    )
    source_values = [
        value
        for value, in rejected.select(source_col).distinct().take(_MAX_IN_FILTER_VALUES)
    ]
    if not source_values:
        return
    existing = load.read(table)
    if len(source_values) < _MAX_IN_FILTER_VALUES:
        existing = existing.filter(_null_safe_isin(col(source_col), source_values))
    row_struct = struct(*table.columns).alias("_row")
    salt_by = spark_partition_id()
    rejected = rejected.select("*", row_struct)
    distinct_rejected = rejected.select("_row").distinct()
    existing = lookup_join(
        existing.select(row_struct), distinct_rejected, ["_row"], "left_semi", salt_by
    ).distinct()
    load.append(table, lookup_join(rejected, existing, ["_row"], "left_anti", salt_by))


def overwrite_current_market(load: Load, raw: DataFrame) -> DataFrame:
    """Overwrite the current-market table with the feed's latest snapshot, typed but unfiltered."""
    return load.deliver(CURRENT_MARKET.name, type_snapshots(get_latest_snapshot(raw)))


def update_current_market(load: Load, raw: DataFrame) -> DataFrame:
    """Return the feed's latest snapshot, saving it unless the current-market table is newer."""
    if not load.holds(CURRENT_MARKET):
        return overwrite_current_market(load, raw)
    latest = materialize(type_snapshots(get_latest_snapshot(raw)))
    incoming_ts, current_ts = (
        df.select(col("ts").cast("string")).take(1)
        for df in (latest, load.read(CURRENT_MARKET))
    )
    return (
        load.deliver(CURRENT_MARKET.name, latest)
        if incoming_ts >= current_ts
        else latest
    )


def archive_ticks(load: Load, retention_sessions: int) -> None:
    """Archive all but each ticker's latest sessions, rewriting only the affected partitions."""
    sessions = with_date(load.read(TICK_HISTORY)).select(*BAR_KEY).distinct()
    ranked = sessions.withColumn("recency", row_number().over(date_desc_window()))
    expired = materialize(ranked.filter(col("recency") > retention_sessions))
    if not (dates := get_partition_dates(expired, DAILY_HISTORY)):
        return
    cutoff_dates = expired.groupBy("ticker").agg(F.max("date").alias("until"))
    ticks = lookup_join(
        load.read(TICK_HISTORY, dates), cutoff_dates, ["ticker"], "left", "ts"
    )
    is_expired = coalesce(to_date("ts") <= col("until"), lit(False))
    run_concurrently(
        load.spark,
        lambda: append_new_rows(load, TICK_ARCHIVE, ticks.filter(is_expired), "skip"),
        lambda: load.replace(TICK_HISTORY, ticks.filter(~is_expired), dates),
    )


def describe_tick_stores(version: Version) -> DataFrame:
    """Compute audit metrics per ticker, session and store (``live`` or ``archive``)."""
    live = version.read(TICK_HISTORY).withColumn("store", lit("live"))
    archived = version.read(TICK_ARCHIVE).withColumn("store", lit("archive"))
    return (
        with_date(live.unionByName(archived))
        .groupBy(*BAR_KEY, "store")
        .agg(
            count("*").alias("ticks"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("i_entered_money").alias("entered_money"),
        )
    )


def compact(store: Store, table: Table, rows_per_file: int = 2_000_000) -> None:
    """Compact date partitions fragmented by multiple writes into as few files as needed.

    A table that still references adopted files is rewritten in full, so that each date can be read
    independently. Readers keep using the old files until the new ones are complete.
    """
    with store.load() as load:
        fragmented_dates = {
            date
            for date, write_count in load.writes_per_date(table).items()
            if write_count > 1
        }
        if load.is_adopted(table) or None in fragmented_dates:
            load.replace(table, load.read(table))
        elif fragmented_dates:
            repartitioned = _repartition_for_compaction(
                load.read(table, fragmented_dates), table, rows_per_file
            )
            load.replace(table, repartitioned, fragmented_dates, rebalance=False)


def describe_tick_dates(ticks: DataFrame) -> DataFrame:
    """Compute audit metrics and the file count per date, for ticks read from a store."""
    ticks_with_file = ticks.withColumns(
        {"date": to_date("ts"), "file": input_file_name()}
    )
    return ticks_with_file.groupBy("date").agg(
        count("*").alias("ticks"),
        count_distinct("ticker").alias("tickers"),
        count_if(isnull("i_buy_pow")).alias("null_power"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("i_entered_money").alias("entered_money"),
        count_distinct("file").alias("files"),
    )


def describe_snapshots(version: Version) -> DataFrame:
    """Summarize the tick count, volume and basket rows of each stored snapshot that has ticks."""

    def get_basket_power(basket: str) -> Column:
        return F.max(when(col("basket") == basket, col("i_buy_pow"))).alias(
            f"{basket}_power"
        )

    ticks = version.read(TICK_HISTORY).groupBy("ts")
    ticks = ticks.agg(count("*").alias("ticks"), try_sum("volume").alias("volume"))
    baskets = version.read(BASKET_HISTORY).groupBy("ts")
    baskets = baskets.agg(
        count("*").alias("group_rows"),
        get_basket_power(MARKET_BASKET),
        get_basket_power(LARGE_CAP_LIST),
    )
    return ticks.join(baskets, "ts", "left").fillna({"group_rows": 0})


def _null_safe_isin(column: Column, values: Sequence) -> Column:
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def _repartition_for_compaction(
    stored: DataFrame, table: Table, rows_per_file: int
) -> DataFrame:
    """Repartition each date to target ``rows_per_file``, capped at its current file count."""
    df = stored.withColumn("_date", to_date(table.dated_by))
    file_row_counts = (
        df.withColumn("_file", input_file_name()).groupBy("_date", "_file").count()
    )
    target_file_count = least(count("*"), ceil(F.sum("count") / rows_per_file)).alias(
        "_files"
    )
    # Safe to broadcast: there is only one row per date.
    df = df.join(
        broadcast(file_row_counts.groupBy("_date").agg(target_file_count)), "_date"
    )
    return df.repartition(
        "_date", pmod(xxhash64(*(table.key or table.columns)), "_files")
    )

"""Incremental loads for the store's history tables.

Each function routes all writes through a ``Load``, so they become visible atomically when the
caller publishes it. Loads are idempotent: rerunning one on the same input changes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from retailtide.operators.bars import with_incremental_average_volume
from retailtide.operators.cleaning import (
    DEFAULT_RULES,
    MarketRules,
    drop_conflicting_quotes,
    get_closing_snapshots,
    get_conflicting_keys,
    reconcile_quotes,
    get_rejected_snapshots,
    filter_session_hours,
    type_snapshots,
)
from retailtide.operators.exports import get_changed_bars, validate_exports
from retailtide.operators.group_flow import group_rows
from retailtide.operators.histories import (
    update_current_market,
    append_basket_flow,
    append_daily,
    append_new_rows,
    append_ticks,
    quarantine_rows,
    read_overlapping_rows,
    upsert,
)
from retailtide.operators.rows import build_daily_rows, build_tick_rows
from retailtide.operators.skew import lookup_join
from retailtide.schemas import (
    BAR_KEY,
    DAILY_HISTORY,
    ORIGINAL_BARS,
    REJECTED_EXPORTS,
    REJECTED_LINES,
    REJECTED_SNAPSHOTS,
    TICK_HISTORY,
    TICK_KEY,
)
from retailtide.session import run_concurrently
from retailtide.sources.feed_files import lines_to_snapshots
from retailtide.sources.landing import read_landing, read_snapshots
from retailtide.sources.scratch import materialize
from retailtide.sources.store import Load


def ingest_raw_feed(load: Load, data_dir: str, landing: str | None) -> DataFrame:
    """Read the raw feed from a data or landing directory, quarantining malformed landing lines."""
    if landing is None:
        return read_snapshots(load.spark, data_dir)
    return quarantine_malformed_lines(
        load, materialize(read_landing(load.spark, landing))
    )


def quarantine_malformed_lines(load: Load, lines: DataFrame) -> DataFrame:
    """Quarantine malformed lines and return the rest in the raw feed schema."""
    quarantine_rows(load, REJECTED_LINES, _get_malformed_lines(lines))
    return lines_to_snapshots(lines)


def load_intraday(
    load: Load,
    raw: DataFrame,
    lists: DataFrame,
    on_duplicate: str = "skip",
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Append ticks and basket flow rows from a raw feed, and return the inserted ticks."""
    quotes, rejected = _validate_and_update_market(load, raw, rules)
    inserted, _, _ = run_concurrently(
        load.spark,
        lambda: append_ticks(load, build_tick_rows(quotes), on_duplicate),
        lambda: append_basket_flow(load, group_rows(quotes, lists), on_duplicate),
        lambda: quarantine_rows(load, REJECTED_SNAPSHOTS, rejected),
    )
    return inserted


def load_daily(
    load: Load,
    raw: DataFrame,
    on_duplicate: str = "skip",
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Append daily bars from each date's closing snapshot, and return the inserted bars."""
    quotes, rejected = _validate_and_update_market(
        load, materialize(get_closing_snapshots(raw)), rules
    )
    inserted, _ = run_concurrently(
        load.spark,
        lambda: append_daily(load, build_daily_rows(quotes), on_duplicate),
        lambda: quarantine_rows(load, REJECTED_SNAPSHOTS, rejected),
    )
    return inserted


def load_feed_lines(
    load: Load,
    lines: DataFrame,
    on_duplicate: str = "skip",
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Append ticks from the lines of landing files, and return the inserted ticks."""
    lines = materialize(lines)
    quotes, rejected = _validate_feed(lines.filter(~col("malformed")), rules)
    inserted, _ = run_concurrently(
        load.spark,
        lambda: append_ticks(load, build_tick_rows(quotes), on_duplicate),
        lambda: quarantine_rows(
            load, REJECTED_LINES, rejected.unionByName(_get_malformed_lines(lines))
        ),
    )
    return inserted


def load_snapshots_atomically(load: Load, ticks: DataFrame) -> DataFrame:
    """Append each snapshot atomically, rejecting it entirely if any of its tick keys already exist.

    Returns the ``incoming`` tick count, ``clashes`` count and ``status`` per snapshot. Conflicting
    keys are written to the ``tick_clashes`` table.
    """
    ticks = materialize(ticks)
    keys = ticks.select(*TICK_KEY)
    existing = read_overlapping_rows(load, TICK_HISTORY, ticks)
    conflicts = load.deliver(
        "tick_clashes", keys.join(existing, list(TICK_KEY), "left_semi")
    )
    conflict_counts = conflicts.groupBy("ts").agg(count("*").alias("clashes"))
    load.append(
        TICK_HISTORY, lookup_join(ticks, conflict_counts, ["ts"], "left_anti", "ticker")
    )

    tick_counts = keys.groupBy("ts").agg(count("*").alias("incoming"))
    status = when(isnull("clashes"), "appended").otherwise("refused")
    return (
        tick_counts.join(conflict_counts, "ts", "left")
        .withColumn("status", status)
        .fillna({"clashes": 0})
    )


def load_late_bars(load: Load, exports: DataFrame) -> DataFrame:
    """Backfill missing daily bars from each bar's earliest export, and return the inserted bars."""
    bars, rejected = validate_exports(exports, newest_wins=False)
    inserted, _ = run_concurrently(
        load.spark,
        lambda: append_daily(load, bars, "skip"),
        lambda: quarantine_rows(load, REJECTED_EXPORTS, rejected),
    )
    return inserted


def load_corrected_bars(load: Load, exports: DataFrame) -> None:
    """Upsert each bar's latest export into the daily history if it is new or has changed.

    A bar's values from before its first correction are preserved in ``original_bars``.
    """
    bars, rejected = validate_exports(exports, newest_wins=True)
    changed = materialize(
        get_changed_bars(bars, read_overlapping_rows(load, DAILY_HISTORY, bars))
    )
    originals = changed.select(
        *BAR_KEY, isnotnull("stored").alias("existed"), "stored.*"
    )
    unchanged = load.read(DAILY_HISTORY).join(changed, list(BAR_KEY), "left_anti")
    updates = with_incremental_average_volume(changed.drop("stored"), unchanged)
    run_concurrently(
        load.spark,
        lambda: upsert(
            load, DAILY_HISTORY, updates, replacing=changed.select(*BAR_KEY)
        ),
        lambda: append_new_rows(load, ORIGINAL_BARS, originals, "skip"),
        lambda: quarantine_rows(load, REJECTED_EXPORTS, rejected),
    )


def _get_malformed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("malformed").withColumn("reason", lit("malformed"))


def _validate_feed(raw: DataFrame, rules: MarketRules) -> tuple[DataFrame, DataFrame]:
    """Return valid in-session quotes and rejected rows, reconciling the raw feed only once."""
    reconciled = materialize(reconcile_quotes(type_snapshots(raw), rules))
    quotes = filter_session_hours(drop_conflicting_quotes(reconciled, rules))
    return quotes, get_rejected_snapshots(raw, get_conflicting_keys(reconciled), rules)


def _validate_and_update_market(
    load: Load, raw: DataFrame, rules: MarketRules
) -> tuple[DataFrame, DataFrame]:
    """Validate a raw feed and concurrently update the current market from its latest snapshot."""
    validated, _ = run_concurrently(
        load.spark,
        lambda: _validate_feed(raw, rules),
        lambda: update_current_market(load, raw),
    )
    return validated

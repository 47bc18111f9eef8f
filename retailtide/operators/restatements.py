"""Recompute average volumes and end-of-day signals after daily bars are corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    lit,
    nullif,
    struct,
)

from retailtide.operators.bars import average_volume
from retailtide.operators.exports import revert_corrections, classify_corrections
from retailtide.operators.histories import upsert
from retailtide.operators.lists import select_tickers
from retailtide.operators.loads import load_corrected_bars
from retailtide.operators.screens import with_signals
from retailtide.schemas import BAR_KEY, BAR_SUMMARY, DAILY_HISTORY, ORIGINAL_BARS
from retailtide.session import run_concurrently
from retailtide.sources.scratch import materialize
from retailtide.sources.store import Load

_SUMMARY_COLUMNS = ("average_volume", "screens")


def summarize_bars(daily: DataFrame) -> DataFrame:
    """Return each bar's average volume and a sorted, comma-separated list of screens it passes."""
    screen_names = array_join(array_sort(array_compact("signals")), ",")
    return with_signals(average_volume(daily)).select(
        *BAR_KEY, "average_volume", nullif(screen_names, lit("")).alias("screens")
    )


def restate_history(load: Load, exports: DataFrame) -> DataFrame:
    """Merge exported corrections, update ``bar_summary``, and write and return ``restated_signals``.

    The change log compares the corrected history with the uncorrected one, so a rerun produces
    the same log. Summaries are recomputed only for tickers with corrected or new bars.
    """
    if load.holds(BAR_SUMMARY):
        stale_tickers = _get_tickers_with_new_bars(load)
    else:
        stale_tickers = load.append(
            BAR_SUMMARY, summarize_bars(load.read(DAILY_HISTORY))
        ).rows.limit(0)
    load_corrected_bars(load, exports)
    originals = load.read(ORIGINAL_BARS)
    stale_tickers = materialize(
        originals.select("ticker").union(stale_tickers.select("ticker")).distinct()
    )
    bars = materialize(select_tickers(load.read(DAILY_HISTORY), stale_tickers))
    new_summary = materialize(summarize_bars(bars))
    updates = new_summary.exceptAll(
        select_tickers(load.read(BAR_SUMMARY), stale_tickers)
    )
    changes = _get_changed_values(
        summarize_bars(revert_corrections(bars, originals)), new_summary
    )
    log_rows = changes.join(
        classify_corrections(bars, originals), list(BAR_KEY), "left"
    ).select(
        *BAR_KEY,
        coalesce("action", lit("unchanged")).alias("action"),
        *(
            col(version)[name].alias(f"{version}_{name}")
            for name in _SUMMARY_COLUMNS
            for version in ("old", "new")
        ),
    )
    change_log, _ = run_concurrently(
        load.spark,
        lambda: load.deliver("restated_signals", log_rows),
        lambda: upsert(load, BAR_SUMMARY, materialize(updates)),
    )
    return change_log


def _get_tickers_with_new_bars(load: Load) -> DataFrame:
    """Return tickers with bars missing from the summary, checking only dates whose counts differ."""
    bars, summary = (
        load.read(table).groupBy("date").count()
        for table in (DAILY_HISTORY, BAR_SUMMARY)
    )
    mismatched_dates = [row.date for row in bars.exceptAll(summary).collect()]
    bars, summary = (
        load.read(table, mismatched_dates) for table in (DAILY_HISTORY, BAR_SUMMARY)
    )
    return bars.join(summary, list(BAR_KEY), "left_anti").select("ticker")


def _get_changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    old = old.select(*BAR_KEY, struct(*_SUMMARY_COLUMNS).alias("old"))
    new = new.select(*BAR_KEY, struct(*_SUMMARY_COLUMNS).alias("new"))
    return new.join(old, list(BAR_KEY), "left").filter(
        ~col("old").eqNullSafe(col("new"))
    )

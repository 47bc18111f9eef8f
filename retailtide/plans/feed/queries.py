"""Jobs that process the raw feed, from landing files to clean quotes."""

from pyspark.sql import DataFrame, SparkSession

from retailtide.operators import cleaning, histories, loads, snapshots
from retailtide.schemas import FEED_TEXT_COLUMNS, REJECTED_SNAPSHOTS
from retailtide.sources.landing import read_feed_lines, read_snapshots
from retailtide.sources.tables import open_store


def read_feed_files(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Read all data lines from the landing files into one DataFrame, flagging malformed lines."""
    return read_feed_lines(spark, data_dir, landing).drop("unparsed")


def type_snapshots(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Cast feed rows, with trimmed tickers, Gregorian timestamps and nulls for invalid numbers."""
    return cleaning.type_snapshots(read_snapshots(spark, data_dir, landing))


def clean_snapshots(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Return one ordinary share quote per ticker and snapshot, with a trading hours flag."""
    return cleaning.clean_snapshots(read_snapshots(spark, data_dir, landing))


def quarantine_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Quarantine feed rows without a unique key, and return all quarantined rows with reasons."""
    with open_store(spark, data_dir, store).load() as load:
        raw = loads.ingest_raw_feed(load, data_dir, landing)
        reconciled = cleaning.reconcile_quotes(cleaning.type_snapshots(raw))
        rejected = cleaning.get_rejected_snapshots(
            raw, cleaning.get_conflicting_keys(reconciled)
        )
        histories.quarantine_rows(load, REJECTED_SNAPSHOTS, rejected)
    return load.store.read(REJECTED_SNAPSHOTS).select(*FEED_TEXT_COLUMNS, "reason")


def replace_current_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Overwrite the current market table with the feed's latest snapshot, and return it."""
    with open_store(spark, data_dir, store).load() as load:
        return histories.overwrite_current_market(
            load, loads.ingest_raw_feed(load, data_dir, landing)
        )


def feed_quality_audit(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Audit each snapshot's completeness and consistency to detect missed or truncated downloads."""
    return snapshots.feed_quality_audit(
        type_snapshots(spark, data_dir, landing=landing)
    )


def ticker_universe(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """List the tickers in each cleaned snapshot, flagging those absent from the previous one."""
    quotes = cleaning.clean_session_quotes(read_snapshots(spark, data_dir, landing))
    return snapshots.ticker_universe(quotes)

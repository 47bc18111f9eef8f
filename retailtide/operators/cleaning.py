"""Clean the raw feed into one ordinary share quote per ticker and snapshot."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    when,
)

from retailtide.functions.clock import SECONDS_PER_HOUR, parse_time
from retailtide.functions.jalali import from_jalali_timestamp
from retailtide.functions.numbers import finite_or_null
from retailtide.functions.reuse import built_once, evaluate_once
from retailtide.functions.text import column_name, trim_to_null
from retailtide.operators.keys import reconcile_duplicates
from retailtide.operators.skew import is_broadcastable, lookup_join, measured
from retailtide.schemas import MEASURE_COLUMNS, TICK_KEY, TYPED_FEED_COLUMNS

# Number of hash buckets for conflicting keys, which caps the size of the broadcast.
_CONFLICT_HASH_BUCKETS = 1 << 22


@dataclass(frozen=True)
class MarketRules:
    """Filters for ordinary share quotes, and the session hours in seconds since midnight."""

    # Block and wholesale trades.
    excluded_trade_types: tuple[str, ...] = ("بلوکی", "عمده")
    # Exchange-traded funds, and rights on the main, over-the-counter and base markets.
    excluded_markets: tuple[str, ...] = (
        "صندوق قابل معامله",
        "حق تقدم بورس",
        "حق تقدم فرابورس",
        "حق تقدم پایه",
    )
    session_start: int = 9 * SECONDS_PER_HOUR
    session_end: int = 14 * SECONDS_PER_HOUR

    def is_ordinary(self) -> Column:
        """Return false for an excluded trade type or market. Nulls do not exclude a row."""
        is_excluded_type = col("trade_type").isin(*self.excluded_trade_types)
        is_excluded_market = col("market").isin(*self.excluded_markets)
        return ~coalesce(is_excluded_type | is_excluded_market, lit(False))

    def in_session(self) -> Column:
        """Return true if the time is within session hours (bounds inclusive) or is null."""
        is_within_hours = col("time_sec").between(self.session_start, self.session_end)
        return coalesce(is_within_hours, lit(True))


DEFAULT_RULES = MarketRules()


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Normalize column names that are still in the feed's format, e.g. from a feed client."""
    return raw.toDF(*map(column_name, raw.columns))


def type_snapshots(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast raw rows to the typed feed schema. Unparseable values become null; no row is dropped.

    NaN must be nulled here, because Spark orders it above every number and it would pass any
    screen. Columns outside the schema are dropped unless listed in ``extra_cols``.
    """
    typed = raw.select(
        _parse_text_columns(),
        "trade_type",
        "market",
        *_cast_finite_measures(),
        *extra_cols
    )
    return typed.withColumn("date", to_date("ts")).select(
        *TYPED_FEED_COLUMNS, *extra_cols
    )


def exclude_instruments(
    typed: DataFrame, rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows with a null ticker, a null download time or an excluded category."""
    return typed.filter(isnotnull("ticker") & isnotnull("ts") & rules.is_ordinary())


def reconcile_quotes(typed: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate ordinary quotes by ticker and snapshot. ``agreed`` is false for conflicts."""
    return reconcile_duplicates(exclude_instruments(typed, rules), TICK_KEY)


def drop_conflicting_quotes(
    reconciled: DataFrame, rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Drop conflicting quotes, as the correct row cannot be determined, and add ``in_session``."""
    return (
        reconciled.filter("agreed")
        .drop("agreed")
        .withColumn("in_session", rules.in_session())
    )


def get_conflicting_keys(reconciled: DataFrame) -> DataFrame:
    """Return the ticker and snapshot keys whose ordinary quotes have conflicting values."""
    return reconciled.filter(~col("agreed")).select(*TICK_KEY)


def clean_snapshots(raw: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Cast the raw feed, keep ordinary share quotes, deduplicate them and drop conflicts."""
    return drop_conflicting_quotes(reconcile_quotes(type_snapshots(raw), rules), rules)


def filter_session_hours(quotes: DataFrame) -> DataFrame:
    """Keep quotes within session hours. History tables store only these; screens use all quotes."""
    return quotes.filter("in_session")


def clean_session_quotes(
    raw: DataFrame, rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the raw feed and keep only the quotes within session hours."""
    return filter_session_hours(clean_snapshots(raw, rules))


def with_key_validation(raw: DataFrame) -> DataFrame:
    """Add the parsed key as ``_ticker`` and ``_ts``, and a rejection ``reason`` if it is invalid."""
    reason = when(isnull("_ticker"), "bad_ticker").when(isnull("_ts"), "bad_download")
    return raw.select("*", _parse_raw_key()).withColumn("reason", reason)


def get_rejected_snapshots(
    raw: DataFrame, conflicts: DataFrame, rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Return raw rows with an invalid or conflicting key, with all columns and a ``reason``.

    If ``conflicts`` is too large to broadcast, rows are pre-filtered by key hash bucket before
    the join.
    """
    join_keys = ["_ticker", "_ts"]
    conflicts = measured(
        conflicts.toDF(*join_keys).withColumn("_conflict", lit("conflict"))
    )
    candidates = with_key_validation(raw)
    if not is_broadcastable(conflicts):
        hash_bucket = pmod(F.hash(*join_keys), lit(_CONFLICT_HASH_BUCKETS))
        conflict_buckets = broadcast(
            conflicts.select(hash_bucket.alias("_hash")).distinct()
        )
        candidates = candidates.join(
            conflict_buckets, hash_bucket == col("_hash"), "left"
        )
        candidates = candidates.filter(isnotnull("_hash") | isnotnull("reason"))
    flagged = lookup_join(
        candidates, conflicts, join_keys, "left", spark_partition_id()
    )
    reason = coalesce("reason", when(rules.is_ordinary(), col("_conflict")))
    return flagged.select(*raw.columns, reason.alias("reason")).filter(
        isnotnull("reason")
    )


def get_latest_snapshot(
    raw: DataFrame, as_of: datetime.datetime | None = None
) -> DataFrame:
    """Return all raw rows of the latest valid download, at or before ``as_of`` if given.

    ``download`` is compared as a raw string so that the filter is pushed down to the scan.
    """
    downloads = _get_valid_downloads(raw)
    if as_of is not None:
        downloads = downloads.filter(
            col("ts") <= lit(as_of.isoformat()).cast("timestamp_ntz")
        )
    latest_download = downloads.orderBy(desc("ts")).limit(1).select("download")
    return raw.filter(col("download") == latest_download.scalar())


def get_closing_snapshots(raw: DataFrame) -> DataFrame:
    """Return the raw rows that are not superseded by a later download on the same date.

    This keeps each date's last snapshot, plus rows with an invalid download time, which are left
    for validation to reject.
    """
    daily_max_ts = F.max("ts").over(Window.partitionBy(to_date("ts")))
    downloads = _get_valid_downloads(raw).withColumn(
        "superseded", col("ts") < daily_max_ts
    )
    superseded = downloads.filter("superseded").select("download")
    return lookup_join(raw, superseded, ["download"], "left_anti", spark_partition_id())


def _get_valid_downloads(raw: DataFrame) -> DataFrame:
    downloads = raw.select("download").distinct()
    return downloads.select(
        "download", evaluate_once(ts=_parse_download_time())
    ).dropna()


@built_once
def _parse_download_time() -> Column:
    return from_jalali_timestamp(col("download"))


@built_once
def _parse_raw_key() -> Column:
    return evaluate_once(
        _ticker=trim_to_null(col("ticker")), _ts=_parse_download_time()
    )


@built_once
def _parse_text_columns() -> Column:
    return evaluate_once(
        ticker=trim_to_null(col("ticker")),
        ts=_parse_download_time(),
        time_sec=parse_time(col("time")),
    )


@built_once
def _cast_finite_measures() -> tuple[Column, ...]:
    return tuple(
        finite_or_null(col(name).cast("double")).alias(name) for name in MEASURE_COLUMNS
    )

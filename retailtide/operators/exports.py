"""Handle daily bars exported from a second store: late arrivals, duplicates and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, spark_partition_id, struct, when

from retailtide.functions.clock import interval_since_epoch
from retailtide.functions.jalali import from_jalali_date
from retailtide.functions.reuse import evaluate_once
from retailtide.functions.text import trim_to_null
from retailtide.operators.keys import reconcile_duplicates
from retailtide.operators.skew import lookup_join
from retailtide.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from retailtide.sources.scratch import materialize

_EXPORT_KEY = ("_ticker", "_date")


def validate_exports(
    exports: DataFrame, newest_wins: bool
) -> tuple[DataFrame, DataFrame]:
    """Split exports into one bar per ticker and date, and rejected rows with their ``reason``.

    Each key uses its latest export if ``newest_wins``, otherwise its earliest. If that export's
    rows conflict, the key is rejected with no fallback to another export.
    """
    parsed_key = evaluate_once(
        _ticker=trim_to_null(col("ticker")), _date=from_jalali_date(col("jalali_date"))
    )
    keyed = exports.select("*", parsed_key)
    export_time = interval_since_epoch(col("exported_at"))
    valid = keyed.dropna(subset=_EXPORT_KEY).select(
        *_EXPORT_KEY, "exported_at", *BAR_VALUE_COLUMNS
    )
    reconciled = materialize(
        reconcile_duplicates(
            valid, _EXPORT_KEY, export_time if newest_wins else -export_time
        )
    )

    bars = (
        reconciled.filter("agreed")
        .select(*_EXPORT_KEY, *BAR_VALUE_COLUMNS)
        .toDF(*BAR_KEY, *BAR_VALUE_COLUMNS)
    )
    conflicts = reconciled.filter(~col("agreed")).select(*_EXPORT_KEY, "agreed")
    reason = (
        when(isnull("_ticker"), "bad_ticker")
        .when(isnull("_date"), "bad_date")
        .when(~col("agreed"), "conflict")
    )
    flagged = lookup_join(keyed, conflicts, _EXPORT_KEY, "left", spark_partition_id())
    return bars, flagged.select(*exports.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def get_changed_bars(bars: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or changed bars, with the existing values in ``stored`` (null for new bars)."""
    values = struct(*BAR_VALUE_COLUMNS)
    joined = bars.join(
        existing.select(*BAR_KEY, values.alias("stored")), list(BAR_KEY), "left"
    )
    return joined.filter(~values.eqNullSafe(col("stored")))


def classify_corrections(bars: DataFrame, originals: DataFrame) -> DataFrame:
    """Label keys that differ from their pre-correction state as ``inserted`` or ``updated``."""
    values = struct(*BAR_VALUE_COLUMNS)
    joined = bars.join(
        originals.select(*BAR_KEY, "existed", values.alias("was")), list(BAR_KEY)
    )
    action = when(~col("existed"), "inserted").when(values != col("was"), "updated")
    return joined.select(*BAR_KEY, action.alias("action")).dropna(subset="action")


def revert_corrections(bars: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the bars with all merged corrections rolled back."""
    uncorrected = bars.join(originals, list(BAR_KEY), "left_anti").select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    return uncorrected.unionByName(originals.filter("existed").drop("existed"))

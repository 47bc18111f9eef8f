"""Unique key enforcement: deduplicate rows, detect conflicts and filter out existing keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


class DuplicateKeyError(ValueError):
    """Raised when a key already exists in the table or appears more than once in the input."""


def reconcile_duplicates(
    df: DataFrame, keys: Sequence[str], priority: Column | None = None
) -> DataFrame:
    """Deduplicate to one row per key, with ``agreed`` true if its rows are equal (null-safe).

    If ``priority`` (a number or an interval) is given, only each key's highest-priority rows are
    compared. Rows are equal exactly when their min equals their max. This needs a single shuffle,
    and map-side aggregation collapses any number of duplicates into one row.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    if priority is None:
        min_row, max_row = F.min(values), F.max(values)
    else:
        min_row = F.min(struct(-priority, values.alias("row")))["row"]
        max_row = F.max(struct(priority, values.alias("row")))["row"]
    deduplicated = df.groupBy(*keys).agg(
        min_row.alias("row"), (min_row == max_row).alias("agreed")
    )
    return deduplicated.select(*keys, "row.*", "agreed")


def get_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    on_duplicate: str = "error",
) -> DataFrame:
    """Return the incoming rows that can be appended without violating the unique key.

    With ``"error"``, an existing or duplicated key raises ``DuplicateKeyError``. With ``"skip"``,
    existing keys are filtered out; the incoming keys must already be unique, as they are after
    ``reconcile_duplicates``.
    """
    if on_duplicate == "skip":
        return incoming.join(existing.select(*keys), list(keys), "left_anti")
    if on_duplicate != "error":
        raise ValueError(
            f"on_duplicate must be 'error' or 'skip', not {on_duplicate!r}."
        )
    key_counts = (
        incoming.select(*keys)
        .unionByName(existing.select(*keys))
        .groupBy(*keys)
        .count()
    )
    duplicate_key = key_counts.filter(col("count") > 1).drop("count").first()
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"The key {duplicate_key.asDict()} would be stored twice."
        )
    return incoming

"""Helpers for reading a job's input tables and opening its store.

A data directory holds each table as ``<name>.parquet``. It can also serve as a store, in which
case tables published by the ingest jobs take precedence over the plain Parquet for all readers.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from retailtide.schemas import BASKET_HISTORY, DAILY_HISTORY, TICK_HISTORY, Table
from retailtide.sources.scratch import new_scratch_path
from retailtide.sources.store import Dates, Store

_log = logging.getLogger(__name__)


def get_parquet_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: Table, store: str | None = None
) -> DataFrame:
    """Read a table with its declared schema from ``store``, falling back to ``data_dir``."""
    for root in filter(None, (store, data_dir)):
        version = Store(spark, root).version()
        if version.holds(table):
            return version.read(table)
        if root == data_dir or version.store.files.exists(
            get_parquet_path(root, table)
        ):
            df = spark.read.schema(table.schema).parquet(get_parquet_path(root, table))
            return df.selectExpr(*(f"`{name}`" for name in table.columns))


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, store: str | None = None
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table, store) for table in tables]


def read_dates(
    spark: SparkSession, data_dir: str, table: Table, dates: Dates
) -> DataFrame:
    """Read a table's rows for the given dates. In a store, all other partitions are pruned."""
    version = Store(spark, data_dir).version()
    if version.holds(table):
        return version.read(table, dates)
    df = read_date_range(
        spark, data_dir, table, min(dates, default=None), max(dates, default=None)
    )
    return df.filter(to_date(table.dated_by).isin(list(dates)))


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read a table's rows from ``start`` to ``end``. Both bounds are inclusive and optional."""
    version = Store(spark, data_dir).version()
    if version.holds(table) and not version.is_adopted(table):
        dates = version.writes_per_date(table)
        return version.read(
            table, {day for day in dates if (start or day) <= day <= (end or day)}
        )
    # Filter on the column's stored type, since casting it to a date would block predicate pushdown.
    df = read_table(spark, data_dir, table)
    time_col = col(table.dated_by)
    if start is not None:
        df = df.filter(time_col >= lit(f"{start}").cast(table.columns[table.dated_by]))
    if end is not None:
        end_of_day = f"{end} {datetime.time.max}"
        df = df.filter(time_col <= lit(end_of_day).cast(table.columns[table.dated_by]))
    return df


def open_store(
    spark: SparkSession, data_dir: str, root: str | None, *history_tables: Table
) -> Store:
    """Open the store at ``root``, seeding any missing ``history_tables`` from ``data_dir``.

    Without a root, a new store is created in the shared scratch directory, so a dry run changes
    no existing data. Plain Parquet history tables are registered in place. Only the tick history
    is then partitioned by date, once, and only in a persistent store, where every poll would
    otherwise scan all of its keys.
    """
    store = Store(spark, root or new_scratch_path(spark, "store"))
    _log.info("Writing to the store at %s", store.root)
    # Register plain Parquet history in the store's directory so the first write does not shadow it.
    for table in (TICK_HISTORY, DAILY_HISTORY, BASKET_HISTORY):
        _seed_table(store, store, table)
    for table in history_tables:
        _seed_table(store, Store(spark, data_dir), table)
    if root and TICK_HISTORY in history_tables:
        partition_tick_history(store)
    return store


def partition_tick_history(store: Store) -> None:
    """Partition a tick history registered in place by date, so loads read only affected dates."""
    if store.version().is_adopted(TICK_HISTORY):
        with store.load() as load:
            load.replace(TICK_HISTORY, load.read(TICK_HISTORY))


def _seed_table(store: Store, source: Store, table: Table) -> None:
    if store.version().holds(table):
        return
    if source.version().holds(table):
        with store.load() as load:
            load.append(table, source.read(table))
    elif source.files.exists(get_parquet_path(source.root, table)):
        with store.load() as load:
            load.adopt(table, get_parquet_path(source.root, table))

"""Store maintenance jobs. For these commands, the data directory is the store root."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retailtide.operators import histories
from retailtide.schemas import CURRENT_MARKET, TICK_HISTORY
from retailtide.sources.store import Store


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Compact the small files left by appends, and return control totals for each tick date."""
    store = Store(spark, root)
    for table in store.version().layouts().values():
        histories.compact(store, table)
    return histories.describe_tick_dates(store.read(TICK_HISTORY))


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the ticks and basket rows stored per snapshot, to verify a restarted load."""
    return histories.describe_snapshots(Store(spark, root).version())


def stored_table(
    spark: SparkSession, root: str, *, table: str = CURRENT_MARKET.name
) -> DataFrame:
    """Read any store table by name, such as a quarantine table or a job's secondary output."""
    return Store(spark, root).read(table)


def unused_folders(spark: SparkSession, root: str) -> DataFrame:
    """List a store's unused directories, which are safe to delete once no job is running on it."""
    folders = pa.array(Store(spark, root).unused_folders(), pa.string())
    return spark.createDataFrame(pa.table({"folder": folders}))

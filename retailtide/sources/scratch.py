"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from retailtide.sources.files import Files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="retailtide-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/retailtide-{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch Parquet table and read them back.

    Like ``checkpoint()``, this truncates the lineage. It also enables column pruning downstream
    and gives Spark accurate size statistics for choosing join strategies. The table is deleted
    when the enclosing ``scratch_scope`` exits, or otherwise when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    try:
        # Without dictionary encoding, writes are faster and file size is closer to in-memory size.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
    finally:
        if (scoped_paths := _scoped_tables.get()) is None:
            Files(spark, path).remove_at_exit(path)
        else:
            scoped_paths.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    return rows in _materialized_paths


def materialize_steps(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    with scratch_scope(SparkSession.active()) as outer_context:
        return outer_context.run(materialize, build_df())


def drop_materialized(df: DataFrame) -> None:
    """Delete a table returned by ``materialize``. It must not be read afterwards."""
    path = _materialized_paths.pop(df)
    Files(df.sparkSession, path).remove(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Context]:
    """Delete, on exit, only the tables that ``materialize`` created within this scope.

    Yields the outer context, which can be used to create tables that must outlive the scope.
    """
    scoped_paths: list[str] = []
    outer_context = copy_context()
    token = _scoped_tables.set(scoped_paths)
    try:
        yield outer_context
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            Files(spark, path).remove(path)

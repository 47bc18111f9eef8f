"""Run streaming jobs so that each micro-batch is committed to the store exactly once."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from retailtide.operators.loads import quarantine_malformed_lines
from retailtide.schemas import FEED_FILES, MARKET_SNAPSHOTS, Table
from retailtide.sources.landing import read_landed_lines, list_files
from retailtide.sources.scratch import materialize, scratch_scope
from retailtide.sources.store import ConcurrentChangeError, Load, Store

BYTES_PER_BATCH_SETTING = "spark.retailtide.bytesPerBatch"

_BATCH_BYTES_PER_CORE = 128 << 20
_MAX_BATCH_RETRIES = 3

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``prepare`` transforms ``source`` row by row, and ``apply`` writes a batch.

    All job state is kept in the store, so a job can consume several streams in sequence.
    """

    name: str
    source: Table
    apply: Callable[[Load, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts files of any age and splits a backlog into bounded batches."""
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BYTES_PER_BATCH_SETTING, str(default_bytes))
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
        recursiveFileLookup=True,
    )


def read_table_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream Parquet files from anywhere under ``path``, using the table's schema."""
    return create_file_stream_reader(spark).schema(table.schema).parquet(path)


def start_stream(
    store: Store, job: StreamJob, stream_df: DataFrame, every_seconds: int | None = None
) -> StreamingQuery:
    """Start the job, resuming from its checkpoint if there is one.

    The query stops after processing all available data, or polls until stopped if ``every_seconds``
    is set. The checkpoint is kept in the store because it is only valid with the store's tables.
    """
    checkpoint_path = f"{get_job_dir(store, job)}/checkpoint"
    if job.name in store.version().batches and not store.files.exists(checkpoint_path):
        raise RuntimeError(
            f"The store has batches of {job.name}, but its checkpoint is gone."
        )
    writer = job.prepare(stream_df).writeStream.option(
        "checkpointLocation", checkpoint_path
    )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    return writer.foreachBatch(partial(apply_once, store, job)).start()


def start_landing_stream(
    store: Store, job: StreamJob, landing_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start the job on a landing directory of CSV, JSON or Parquet feed files, or Parquet ticks.

    Feed file schemas vary, so the stream only lists the files and each batch reads their contents.
    """
    if job.source not in (FEED_FILES, MARKET_SNAPSHOTS):
        return start_stream(
            store,
            job,
            read_table_stream(store.spark, landing_dir, job.source),
            every_seconds,
        )

    def apply(load: Load, files_df: DataFrame) -> None:
        lines_df = read_landed_lines(files_df)
        if job.source is FEED_FILES:
            job.apply(load, with_file_placeholders(lines_df, files_df))
        else:
            job.apply(
                load,
                job.prepare(quarantine_malformed_lines(load, materialize(lines_df))),
            )

    listing_df = list_files(create_file_stream_reader(store.spark), landing_dir)
    return start_stream(
        store, StreamJob(job.name, job.source, apply), listing_df, every_seconds
    )


def with_file_placeholders(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add a placeholder row with a null line number per file, so that empty files are recorded."""
    return lines_df.unionByName(files_df.select("file_id"), allowMissingColumns=True)


def apply_once(store: Store, job: StreamJob, batch: DataFrame, batch_id: int) -> None:
    """Commit a batch's writes together with its ID, skipping an already committed batch.

    Streams on the same landing directory share a quarantine table, so write conflicts are retried.
    """
    for _ in range(_MAX_BATCH_RETRIES):
        with suppress(ConcurrentChangeError):
            return _apply_batch_idempotently(store, job, batch, batch_id)
    return _apply_batch_idempotently(store, job, batch, batch_id)


def get_job_dir(store: Store, job: StreamJob) -> str:
    return f"{store.root}/_streams/{job.name}"


def _apply_batch_idempotently(
    store: Store, job: StreamJob, batch: DataFrame, batch_id: int
) -> None:
    load = Load(store)
    last_batch_id = load.batches.get(job.name, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"The checkpoint of {job.name} is behind the store's batch {last_batch_id}."
        )
    if batch_id > last_batch_id:
        with scratch_scope(store.spark):
            job.apply(load, batch)
            load.record_batch(job.name, batch_id)
            load.publish()

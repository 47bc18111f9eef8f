"""Backfill a streaming job from a table in the data directory, which may grow between runs.

The table's files are streamed in place, and Spark's checkpoint ensures each is processed exactly
once. The first file is split into batches, each run as a separate query, so that a faulty job
fails fast. The batch boundaries are fixed the first time the table is replayed into the store.
"""

import json
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from retailtide.sources.files import literal_glob
from retailtide.sources.landing import list_files
from retailtide.sources.store import Store
from retailtide.sources.tables import get_parquet_path
from retailtide.streaming.runner import (
    StreamJob,
    create_file_stream_reader,
    start_stream,
    get_job_dir,
)

INITIAL_BATCHES = 2

_MAX_INITIAL_ROWS = 100_000


class SourceTableChangedError(RuntimeError):
    """Already processed source rows were rewritten or deleted. Replay into a new store."""


def replay(store: Store, job: StreamJob, data_dir: str) -> None:
    """Run the job on all unprocessed files of its source table in ``data_dir``."""
    table = job.source
    source_version = Store(store.spark, data_dir).version()
    parquet_path = get_parquet_path(source_version.store.root, table)
    paths = (
        source_version.paths(table) if source_version.holds(table) else [parquet_path]
    )
    if not paths:
        return
    files_df = list_files(store.spark.read, literal_glob(*paths)).drop("file_id")
    files_df = files_df.withColumn(
        "replaced", lit(str(source_version.replaced_dates(table)))
    )
    ledger_name = f"files_replayed_for_{job.name}"
    if ledger_name in store.version().tables and (
        changed_file := store.read(ledger_name).exceptAll(files_df).first()
    ):
        raise SourceTableChangedError(
            f"{changed_file.path} has changed since {job.name} read it."
        )
    if not (batch_plan := _plan_initial_batches(store, job, files_df)):
        return
    first_file, batch_size = batch_plan

    def run_stage(name: str, files: list[str], predicate: Column) -> None:
        reader = create_file_stream_reader(store.spark).schema(table.schema)
        if any(
            f"/{column}=" in unquote(first_file)[len(parquet_path) :]
            for column in table.columns
        ):
            reader = reader.options(recursiveFileLookup=False, basePath=parquet_path)
        stream_df = reader.parquet(literal_glob(*files)).filter(
            predicate & source_version.is_live(table)
        )
        stage_job = replace(job, name=f"{job.name}/{name}")
        start_stream(
            store, stage_job, stream_df.select(*table.columns)
        ).awaitTermination()

    batch_index_col = floor(col("_metadata.row_index") / batch_size)
    for index in range(INITIAL_BATCHES):
        if f"{job.name}/opening_{index}" not in store.version().batches:
            run_stage(
                f"opening_{index}", [unquote(first_file)], batch_index_col == index
            )
    run_stage(
        "table",
        paths,
        (col("_metadata.file_path") != first_file)
        | (batch_index_col >= INITIAL_BATCHES),
    )
    with store.load() as load:
        load.deliver(ledger_name, files_df)


def _plan_initial_batches(
    store: Store, job: StreamJob, files_df: DataFrame
) -> tuple[str, int] | None:
    """Return the first file and the rows per initial batch, or None if there are no files yet."""
    plan_path = f"{get_job_dir(store, job)}/opening.json"
    if not store.files.exists(plan_path):
        if (first_file := files_df.agg(F.min("path")).first()[0]) is None:
            return None
        reader = store.spark.read.schema(job.source.schema)
        row_count = reader.parquet(literal_glob(unquote(first_file))).count()
        batch_size = min(_MAX_INITIAL_ROWS, row_count // (INITIAL_BATCHES + 1) + 1)
        store.files.create_text(plan_path, json.dumps([first_file, batch_size]))
    return tuple(json.loads(store.files.read_text(plan_path)))

"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet cannot atomically append to two tables or overwrite a date partition. Every write
therefore goes to a new folder, and a small version file listing the live folders is written
last::

    <root>/_versions/0000000007.json
    <root>/tick_history/<write_id>/day=2024-05-20/part-*.parquet

An interrupted job leaves unreferenced folders, which readers never see. Nothing is overwritten or
deleted; ``Store.unused_folders`` lists the folders that a retention policy may clean up.
"""

import datetime
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from retailtide.schemas import Table
from retailtide.sources.files import Files

Dates = Collection[datetime.date]
# Inclusive (min, max) timestamps, kept as strings to avoid time zone conversion in Python.
TimeSpan = tuple[str, str]

_PARTITION_COLUMN = "day"
_MAX_PUBLISH_RETRIES = 5


class ConcurrentChangeError(RuntimeError):
    """Another job committed to the same table first. Nothing was published; rerun the job."""


@dataclass
class _TableManifest:
    """A table's schema, live folders, and any adopted external files with their replaced dates.

    ``spans`` holds each folder's min and max timestamps, if the writer recorded them.
    """

    columns: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    dated_by: str | None = None
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    replaced_dates: list[str] = field(default_factory=list)
    spans: dict[str, list[str]] = field(default_factory=dict)

    def folders_of(self, dates: Dates | None, span: TimeSpan | None) -> list[str]:
        def overlaps_span(folder: str) -> bool:
            bounds = self.spans.get(folder)
            return (
                not span
                or not bounds
                or (bounds[0] <= span[1] and span[0] <= bounds[1])
            )

        date_folders = (
            name
            for name in self.folders
            if dates is None or _parse_partition_date(name) in dates
        )
        return list(filter(overlaps_span, date_folders))


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write as read back, its folders, and its partition dates, if any."""

    rows: DataFrame
    dates: list[datetime.date]
    folders: list[str]


class Store:
    """The tables under ``root``. Reads use the latest version; writes go through ``load``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Files(spark, str(root))
        self.root = self.files.absolute(str(root))

    def read(self, table: Table | str) -> DataFrame:
        """Read all published rows of a table."""
        return self.version().read(table)

    def version(self) -> "Version":
        """Return the latest version. Use a single version for consistent reads across tables."""
        return Version(self)

    @contextmanager
    def load(self) -> Iterator["Load"]:
        """Open a transaction whose writes are published atomically if the block succeeds."""
        load = Load(self)
        yield load
        load.publish()

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, including in-progress writes."""
        unused = []
        for name, manifest in self.version().tables.items():
            for write_id in self.files.names(f"{self.root}/{name}"):
                folders = set(self.day_folders(name, write_id) or [write_id]) - set(
                    manifest.folders
                )
                unused += [f"{self.root}/{name}/{folder}" for folder in sorted(folders)]
        return unused

    def day_folders(self, table_name: str, write_id: str) -> list[str]:
        names = self.files.names(f"{self.root}/{table_name}/{write_id}")
        return [
            f"{write_id}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]


class Version:
    """A point-in-time view of a store's tables and the last batch ID applied by each stream."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self.number = self._newest_number()
        self.tables: dict[str, _TableManifest] = {}
        self.batches: dict[str, int] = {}
        if self.number:
            metadata = json.loads(store.files.read_text(self._file(self.number)))
            self.tables = {
                name: _TableManifest(**entry)
                for name, entry in metadata["tables"].items()
            }
            self.batches = metadata["batches"]

    def holds(self, table: Table) -> bool:
        return table.name in self.tables

    def layouts(self) -> dict[str, Table]:
        """Return the stored definition of every table, keyed by name."""
        return {
            name: Table(name, manifest.columns, tuple(manifest.key), manifest.dated_by)
            for name, manifest in self.tables.items()
        }

    def read(
        self,
        table: Table | str,
        dates: Dates | None = None,
        span: TimeSpan | None = None,
    ) -> DataFrame:
        """Read a table, pruning partitions to ``dates`` if given.

        ``span`` also skips folders known to be outside that time range, but does not filter rows.
        A table that was never written is empty, and columns missing from older files are null.
        """
        if isinstance(table, str):
            if table not in self.tables:
                raise KeyError(
                    f"The store has no table {table}, only {sorted(self.tables)}."
                )
            table = self.layouts()[table]
        manifest = self.tables.get(table.name, _TableManifest())
        written_df = self._read_folders(table, manifest.folders_of(dates, span))
        if manifest.adopted is None:
            return written_df
        adopted_df = self.spark.read.schema(table.schema).parquet(manifest.adopted)
        if dates is not None:
            adopted_df = adopted_df.filter(to_date(table.dated_by).isin(list(dates)))
        if manifest.replaced_dates:
            adopted_df = adopted_df.filter(
                ~to_date(table.dated_by).isin(self.replaced_dates(table))
            )
        return adopted_df.select(*table.columns).unionByName(written_df)

    def paths(self, table: Table) -> list[str]:
        """Return a table's data paths. Rows read from them must be filtered with ``is_live``."""
        manifest = self.tables[table.name]
        written_paths = [
            f"{self.store.root}/{table.name}/{folder}" for folder in manifest.folders
        ]
        return [manifest.adopted, *written_paths] if manifest.adopted else written_paths

    def is_live(self, table: Table) -> Column:
        """Return a predicate that excludes rows of adopted files whose dates have been replaced."""
        if not (replaced_dates := self.replaced_dates(table)):
            return lit(True)
        is_store_file = col("_metadata.file_path").rlike(
            f"/{table.name}/[0-9a-f]{{32}}/{_PARTITION_COLUMN}="
        )
        return is_store_file | ~to_date(table.dated_by).isin(replaced_dates)

    def replaced_dates(self, table: Table) -> list[datetime.date]:
        iso_dates = self.tables.get(table.name, _TableManifest()).replaced_dates
        return list(map(datetime.date.fromisoformat, iso_dates))

    def writes_per_date(self, table: Table) -> Counter[datetime.date | None]:
        """Count the live writes per partition date. Unpartitioned tables use the key ``None``."""
        folders = self.tables.get(table.name, _TableManifest()).folders
        return Counter(
            _parse_partition_date(name) if table.dated_by else None for name in folders
        )

    def is_adopted(self, table: Table) -> bool:
        return self.holds(table) and self.tables[table.name].adopted is not None

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in table.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_columns).limit(0)
        paths = (f"{self.store.root}/{table.name}/{folder}" for folder in folders)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _newest_number(self) -> int:
        """Find the latest version by exponential search, as versions are contiguous from 1."""

        def is_missing(number: int) -> bool:
            return not self.store.files.exists(self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _file(self, number: int) -> str:
        return f"{self.store.root}/_versions/{number:010d}.json"


class Load(Version):
    """An open transaction. It reads its own writes, which others see only after ``publish``."""

    def __init__(self, store: Store):
        super().__init__(store)
        self._tables_before = deepcopy(self.tables)
        self._delivered: set[str] = set()
        self._applied: dict[str, int] = {}

    def widen(self, table: Table) -> None:
        """Create the table if needed and add any missing columns, without rewriting files."""
        empty_manifest = _TableManifest(key=list(table.key), dated_by=table.dated_by)
        columns = self.tables.setdefault(table.name, empty_manifest).columns
        for name, data_type in table.columns.items():
            if columns.setdefault(name, data_type) != data_type:
                raise ValueError(
                    f"{table.name}.{name} is {columns[name]}, not {data_type}."
                )

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet files at an absolute path as a table. They must not change."""
        if self.holds(table):
            raise ValueError(f"The store already holds {table.name}.")
        self.widen(table)
        self.tables[table.name].adopted = path

    def append(
        self, table: Table, df: DataFrame, rebalance: bool = True
    ) -> WriteResult:
        """Append rows to a table without checking for duplicate keys.

        Rebalancing writes a small date partition as one file and splits a large one across tasks.
        Each file is sorted by key, so that a ticker lookup can skip most of its data.
        """
        self.widen(table)
        write_id = uuid4().hex
        path = f"{self.store.root}/{table.name}/{write_id}"
        df = df.selectExpr(*(_stored_column_sql(table, name) for name in table.columns))
        if table.dated_by is None:
            df.write.parquet(path)
            folders = [write_id] if self._has_rows(path) else []
            dates = []
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, to_date(table.dated_by))
            if rebalance:
                partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *table.key
            ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
            folders = self.store.day_folders(table.name, write_id)
            dates = list(map(_parse_partition_date, folders))
        self.tables[table.name].folders += folders
        return WriteResult(self._read_folders(table, folders), dates, folders)

    def note_span(
        self, table: Table, write_result: WriteResult, span: TimeSpan | None
    ) -> None:
        """Record a write's timestamp bounds so that reads of other time ranges can skip it."""
        if span:
            self.tables[table.name].spans |= {
                folder: list(span) for folder in write_result.folders
            }

    def replace(
        self,
        table: Table,
        df: DataFrame,
        dates: Dates | None = None,
        span: TimeSpan | None = None,
        rebalance: bool = True,
    ) -> WriteResult:
        """Overwrite the whole table, or only what ``read`` returns for ``dates`` and ``span``."""
        if dates is None:
            self.tables.pop(table.name, None)
        elif manifest := self.tables.get(table.name):
            replaced_folders = set(manifest.folders_of(dates, span))
            manifest.folders = [
                name for name in manifest.folders if name not in replaced_folders
            ]
            manifest.spans = {
                name: bounds
                for name, bounds in manifest.spans.items()
                if name not in replaced_folders
            }
            if manifest.adopted is not None:
                manifest.replaced_dates = sorted(
                    {*manifest.replaced_dates, *map(str, dates)}
                )
        return self.append(table, df, rebalance)

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Save a job's output as table ``name`` and read it back. The last commit wins."""
        self._delivered.add(name)
        return self.replace(Table(name, dict(df.dtypes)), df).rows

    def record_batch(self, stream: str, batch_id: int) -> None:
        """Record a stream's batch ID in this commit so that the batch is never applied twice."""
        self._applied[stream] = batch_id

    def publish(self) -> None:
        """Commit all writes atomically, preserving concurrent changes to other tables."""
        for _ in range(_MAX_PUBLISH_RETRIES):
            with suppress(FileExistsError):
                return self._publish_after(self.store.version())
        return self._publish_after(self.store.version())

    def _has_rows(self, path: str) -> bool:
        """Check for rows. Spark writes one file even for empty output, which reads can skip."""
        file_names = self.store.files.names(path)
        return any(
            self.store.files.parquet_rows(f"{path}/{name}") for name in file_names
        )

    def _publish_after(self, latest: Version) -> None:
        """Write the version after ``latest``, failing if another job has already written it."""
        for name, manifest in self.tables.items():
            base_manifest = self._tables_before.get(name)
            if manifest == base_manifest:
                continue
            if latest.tables.get(name) != base_manifest and name not in self._delivered:
                raise ConcurrentChangeError(
                    f"{name} changed while this job was writing to it."
                )
            latest.tables[name] = manifest
        metadata = {
            "tables": {
                name: asdict(manifest) for name, manifest in latest.tables.items()
            },
            "batches": latest.batches | self._applied,
        }
        self.store.files.create_text(
            self._file(latest.number + 1), json.dumps(metadata)
        )


def _stored_column_sql(table: Table, name: str) -> str:
    """Build SQL casting a column to its declared type. Null key or partition values raise."""
    expression = f"`{name}`"
    if name in (*table.key, table.dated_by):
        expression = f"coalesce({expression}, raise_error('{table.name}.{name} must not be null.'))"
    return f"CAST({expression} AS {table.columns[name]}) AS `{name}`"


def _parse_partition_date(folder: str) -> datetime.date:
    return datetime.date.fromisoformat(folder.rpartition("=")[2])

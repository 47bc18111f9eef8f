"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def literal_glob(*paths: str) -> str:
    """Build one glob matching exactly these paths, which must be on the same file system."""
    parent = os.path.commonprefix(paths).rpartition("/")[0]
    relative_paths = (literal_path(path[len(parent) + 1 :]) for path in paths)
    return f"{literal_path(parent)}/{{{','.join(relative_paths)}}}"


class Files:
    """Wrapper for the file system of ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's non-hidden entry names, sorted, or ``[]`` if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_rows(self, path: str) -> int:
        """Return the row count from a Parquet file's footer."""
        # Pass the configuration, or the reader would reparse Hadoop's defaults for every file.
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(self._system.getConf(), self._path(path))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def remove_at_exit(self, directory: str) -> None:
        """Mark a scratch directory created by this run for deletion on application exit."""
        self._system.deleteOnExit(self._path(directory))

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._system.delete(self._path(directory), True)

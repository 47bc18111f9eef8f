"""Read a landing directory of CSV, JSON and Parquet files with Spark's built-in readers.

Files of any size are split across tasks. A file's ID is the hash of its path, and its extension
determines its format. Unparseable lines and Parquet files that cannot be fully read each produce
a ``malformed`` row.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, NullType, NumericType, StructType

from retailtide.functions.numbers import finite_or_null, parse_number
from retailtide.functions.text import column_name
from retailtide.operators.skew import lookup_join
from retailtide.schemas import (
    FEED_COLUMNS,
    FEED_FILES,
    FEED_TEXT_COLUMNS,
    MARKET_SNAPSHOTS,
)
from retailtide.sources.feed_files import (
    lines_to_snapshots,
    parse_feed_files,
    parse_lines,
    with_header_layout,
)
from retailtide.sources.files import literal_path
from retailtide.sources.scratch import materialize
from retailtide.sources.tables import read_table

_TEXT_EXTENSIONS = (".csv", ".json", ".jsonl", ".ndjson")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_CONCURRENT_FOOTER_READS = 16
# Spark error conditions that indicate a corrupt file rather than a cluster failure.
_CORRUPT_FILE_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "PARQUET_",
    "COLUMN_ALREADY_EXISTS",
)


def read_feed_lines(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Read data lines from ``landing`` if given, or else from the feed files table."""
    if landing is None:
        return parse_feed_files(read_table(spark, data_dir, FEED_FILES))
    return read_landing(spark, landing)


def read_snapshots(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Read the raw feed from the snapshots table, or from ``landing`` if given.

    Landed lines that are not malformed are materialized, so they are parsed only once.
    """
    if landing is None:
        return read_table(spark, data_dir, MARKET_SNAPSHOTS)
    return materialize(lines_to_snapshots(read_landing(spark, landing)))


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read the data lines of the CSV, JSON and Parquet files in a landing directory."""
    return read_landed_lines(list_files(spark.read, landing_dir))


def list_files(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Recursively list each file's ID, URI, size and modification time without opening it."""
    reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(directory)
        .select(
            _file_id(),
            col("_metadata.file_path").alias("path"),
            "length",
            "modificationTime",
        )
    )


def read_landed_lines(files: DataFrame) -> DataFrame:
    """Read the listed files into the ``parse_feed_files`` schema. Each Parquet row is one line."""
    spark = files.sparkSession
    uris = files.select("path").toArrow()["path"].to_pylist()
    text_uris = [uri for uri in uris if uri.lower().endswith(_TEXT_EXTENSIONS)]
    parquet_uris = [uri for uri in uris if uri.lower().endswith(".parquet")]
    uris_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for uri, schema in zip(
            parquet_uris, pool.map(partial(_read_parquet_schema, spark), parquet_uris)
        ):
            uris_by_schema[schema].append(uri)
    corrupt_uris = uris_by_schema.pop(None, [])
    line_dfs = []
    for schema, schema_uris in uris_by_schema.items():
        line_dfs += _read_parquet_lines(spark, schema, schema_uris, corrupt_uris)
    if text_uris:
        line_dfs.append(_read_text_lines(spark, text_uris))
    return reduce(
        DataFrame.unionByName, [*line_dfs, _mark_unreadable_files(files, corrupt_uris)]
    )


def _read_text_lines(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read and parse text files, assigning each line its line number.

    Each task numbers the lines in its own block, then the line count of the file's preceding
    blocks is added as an offset.
    """
    raw_df = spark.read.options(lineSep="\n", ignoreMissingFiles=True).text(
        _uris_to_paths(uris)
    )
    lines = materialize(
        raw_df.select(
            _file_id(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            lower("_metadata.file_name").endswith(".csv").alias("is_csv"),
            regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line"),
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        count("*").alias("lines"), F.min("place").alias("place")
    )
    first_line_ids = blocks.filter(col("block") == 0).select("place")
    headers = lookup_join(
        lines.filter("is_csv"), first_line_ids, ["place"], "left_semi", "place"
    )
    headers = with_header_layout(headers, col("line")).select(
        "file_id", "width", "places"
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - col("lines")
    blocks = blocks.select(
        "file_id", "block", (preceding_line_count + 1 - col("place")).alias("offset")
    )
    blocks = blocks.join(headers, "file_id", "left")
    with_offsets = lookup_join(lines, blocks, ["file_id", "block"], "inner", "place")
    return parse_lines(
        with_offsets.withColumn("line_no", (col("place") + col("offset")).cast("int"))
    )


def _read_parquet_schema(spark: SparkSession, uri: str) -> StructType | None:
    try:
        return spark.read.parquet(*_uris_to_paths([uri])).schema
    except (Py4JJavaError, PySparkException) as error:
        _raise_unless_corrupt_file(error)
        return None


def _read_parquet_lines(
    spark: SparkSession, schema: StructType, uris: list[str], corrupt_uris: list[str]
) -> list[DataFrame]:
    """Read Parquet files that share a schema.

    If the read fails, bisect the files to find the corrupt ones and add them to ``corrupt_uris``.
    """
    raw_df = spark.read.schema(schema).parquet(*_uris_to_paths(uris))
    fields = {
        column_name(field.name): (raw_df[index], field.dataType)
        for index, field in enumerate(schema)
    }
    null_field = lit(None), NullType()
    lines = raw_df.select(
        _file_id(),
        (col("_metadata.row_index") + 1).cast("int").alias("line_no"),
        lit(False).alias("malformed"),
        *(
            _cast_feed_value(name, *fields.get(name, null_field)).alias(name)
            for name in FEED_COLUMNS
        ),
        lit(None).cast("string").alias("unparsed"),
    )
    try:
        return [materialize(lines)]
    except (Py4JJavaError, PySparkException) as error:
        _raise_unless_corrupt_file(error)
    if len(uris) == 1:
        corrupt_uris += uris
        return []
    halves = uris[::2], uris[1::2]
    return [
        df
        for half in halves
        for df in _read_parquet_lines(spark, schema, half, corrupt_uris)
    ]


def _cast_feed_value(name: str, value: Column, data_type: DataType) -> Column:
    text = make_valid_utf8(value.try_cast("string"))
    if name in FEED_TEXT_COLUMNS:
        return nullif(text, lit(""))
    is_numeric = isinstance(data_type, NumericType)
    return (
        finite_or_null(value.try_cast("double")) if is_numeric else parse_number(text)
    )


def _mark_unreadable_files(files: DataFrame, uris: list[str]) -> DataFrame:
    return files.filter(col("path").isin(uris)).select(
        "file_id",
        lit(1).alias("line_no"),
        lit(True).alias("malformed"),
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in FEED_COLUMNS.items()
        ),
        concat(lit("Unreadable Parquet file: "), "path").alias("unparsed"),
    )


def _raise_unless_corrupt_file(error: Exception) -> None:
    if not any(f"[{condition}" in str(error) for condition in _CORRUPT_FILE_ERRORS):
        raise error


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")


def _uris_to_paths(uris: list[str]) -> list[str]:
    return [literal_path(unquote(uri)) for uri in uris]

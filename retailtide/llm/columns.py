"""Spark SQL helpers for adding columns without name collisions and for bounded sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def to_utf8_bytes(text_col: str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def with_generator_columns(
    df: DataFrame, generator: Column, names: Sequence[str]
) -> DataFrame:
    """Add or replace a generator's output columns, even if it reads a column of the same name."""
    packed_df = df.select(struct("*").alias("_row"), generator)
    return unpack_row(packed_df, "_row", {name: col(name) for name in names})


def unpack_row(
    packed_df: DataFrame, row_col: str, new_columns: dict[str, Column]
) -> DataFrame:
    """Flatten the struct ``row_col`` and append ``new_columns``, dropping fields they replace."""
    passthrough_cols = [
        name
        for name in packed_df.schema[row_col].dataType.names
        if name.lower() not in new_columns
    ]
    return packed_df.select(
        *(col(row_col)[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def to_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of the original row with its text blanked."""
    row_struct = struct("*").withField(text_col, lit(""))
    return docs.select(
        col(id_col).alias("doc_id"),
        col(text_col).alias("text"),
        row_struct.alias("row"),
    )


def restore_documents(
    keyed_df: DataFrame, text_col: str, new_text: Column
) -> DataFrame:
    """Restore ``to_keyed_texts`` output to its original schema, with ``new_text`` as the text."""
    return keyed_df.select(
        col("row").withField(text_col, new_text).alias("row")
    ).select("row.*")


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, independent of partitioning."""
    unit_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2**53
    # Prefilter so that rows with hashes well above the cutoff are not sorted.
    fraction = (2 * max_rows + 100) / max(1, df.count())
    return df.filter(unit_hash < fraction).orderBy(unit_hash, key).limit(max_rows)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

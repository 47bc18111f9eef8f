"""Helpers for applying NumPy functions to DataFrames in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailtide.llm.columns import with_generator_columns
from retailtide.llm.ragged import chunks, lengths_to_offsets

Batches = Iterator[pa.RecordBatch]

SPARSE_SCHEMA = "slot bigint, value double"

# Spark batches by row count. Batches are split again by total length to bound memory on long texts.
_SLICE_LENGTH = 1 << 21


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[Iterator[pa.Array]], Iterator[Iterable[Sequence]]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns of ``schema``, computed from a binary, array or struct column.

    ``compute_fn`` is called once per task and yields the output columns for each slice of
    ``input_col``. No other column leaves the JVM.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            array[chunk]
            for array in arrays
            for chunk in chunks(value_lengths(array), _SLICE_LENGTH)
        )
        for columns in compute_fn(slices):
            typed_columns = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=fields)

    # Wrap the UDF in a generator so Spark does not copy it into each dependent filter and projection.
    result = inline(F.array(arrow_udf(compute_columns, return_type)(input_col)))
    return with_generator_columns(df, result, return_type.names)


def sum_over_partitions(
    df: DataFrame, aggregate_fn: Callable[[Batches], np.ndarray], *shape: int
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each partition and sum the resulting arrays of fixed ``shape``."""
    return collect_sparse_sum(
        df.mapInArrow(
            lambda batches: [to_sparse_batch(aggregate_fn(batches))], SPARSE_SCHEMA
        ),
        *shape
    )


def to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    """Convert an array's non-zero entries to ``SPARSE_SCHEMA`` rows."""
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"slot": indices, "value": values.ravel()[indices].astype(np.float64)}
    )


def collect_sparse_sum(sparse_df: DataFrame, *shape: int) -> np.ndarray:
    """Sum ``SPARSE_SCHEMA`` rows by slot in Spark and collect a dense array of ``shape``."""
    sums = sparse_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    dense = np.zeros(shape)
    dense.flat[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return dense


def value_lengths(array: pa.Array) -> np.ndarray:
    """Return the length of each binary value, list, or first field of a struct; 0 for nulls."""
    if pa.types.is_struct(array.type):
        return value_lengths(array.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    return length_fn(array).fill_null(0).to_numpy()


def flatten_binary(array: pa.Array) -> np.ndarray:
    """Return a zero-copy view of a binary array's concatenated bytes. Assumes no nulls."""
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if pa.types.is_large_binary(array.type) else np.int32
    )
    return np.frombuffer(data, np.uint8)[
        offsets[array.offset] : offsets[array.offset + len(array)]
    ]


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a contiguous array's bytes into Arrow binary values of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

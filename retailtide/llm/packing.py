"""Shuffle many small records of one NumPy dtype by packing them into one row per batch and bucket.

Spark then shuffles a few large rows, avoiding the overhead of one row per record.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from retailtide.llm import ragged
from retailtide.llm.columns import get_shuffle_partitions
from retailtide.llm.frames import Batches, flatten_binary, to_binary_array

PACKED_SCHEMA = "bucket int, records binary"

# Spark tracks a shuffle block per map task and partition, so the partition count must be capped.
_MOST_PARTITIONS = 1 << 15


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Group records by bucket id and pack each group into one ``PACKED_SCHEMA`` row."""
    bucket_ids = bucket_ids.astype(np.int32)
    order = ragged.stable_argsort(bucket_ids)
    starts, counts = ragged.find_runs(bucket_ids[order])
    payloads = to_binary_array(
        records.take(order).view(np.uint8), counts * records.itemsize
    )
    return pa.record_batch({"bucket": bucket_ids[order[starts]], "records": payloads})


def choose_num_partitions(rows: DataFrame, num_buckets: int) -> int:
    """Use one partition per bucket, up to a cap that only the shuffle partitions setting raises."""
    return min(num_buckets, max(_MOST_PARTITIONS, get_shuffle_partitions(rows)))


def map_buckets(
    packed: DataFrame,
    num_buckets: int,
    kind: np.dtype,
    map_fn: Callable[[np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each bucket's records and return its rows. Empty buckets are skipped.

    The caller must choose enough buckets to bound their size. A task loads one bucket at a time,
    so its memory stays bounded regardless of the number of partitions.
    """
    num_partitions = choose_num_partitions(packed, num_buckets)
    partitioned = packed.repartitionById(num_partitions, col("bucket") % num_partitions)
    if num_partitions < num_buckets:
        partitioned = partitioned.sortWithinPartitions("bucket")

    def map_partition(batches: Batches) -> Batches:
        return chain.from_iterable(map(map_fn, _unpack_buckets(batches, kind)))

    return partitioned.mapInArrow(map_partition, schema)


def _unpack_buckets(batches: Batches, kind: np.dtype) -> Iterator[np.ndarray]:
    """Yield each bucket's records. A bucket's rows must be contiguous but may span batches."""
    chunks = (
        batch.slice(start, count)
        for batch in batches
        for start, count in zip(*ragged.find_runs(batch["bucket"].to_numpy()))
    )
    for _, bucket_chunks in groupby(
        chunks, key=lambda chunk: chunk["bucket"][0].as_py()
    ):
        yield np.concatenate(
            [flatten_binary(chunk["records"]) for chunk in bucket_chunks]
        ).view(kind)

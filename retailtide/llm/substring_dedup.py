"""Exact substring deduplication: remove long substrings that occur in an earlier document.

Boilerplate and quoted passages repeat across otherwise different documents, and models memorize
repeated text (Lee et al., 2022). The algorithm uses suffix arrays and has three steps:

1. ``find_shared_passages`` partitions the text so that equal byte windows land in the same group.
2. Each task splits its groups into shards of bounded size. A shard's suffix array and LCP array
   identify its equal windows, and a group that spans shards is merged across them by binary search.
   A window is removed if a document with a smaller id also contains it. Among exact duplicates of
   a passage only the earliest is sorted, since the others are removed in full.
3. A group too large for one task is split. Only the windows that survive within their own part are
   shuffled again, partitioned by content and compared in full, so a third of the corpus may be
   copies of one text. If many copies also share an id, only one of them is processed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from retailtide.llm import ragged
from retailtide.llm.columns import (
    restore_documents,
    to_keyed_texts,
    get_shuffle_partitions,
    to_utf8_bytes,
    unpack_row,
)
from retailtide.llm.frames import (
    Batches,
    flatten_binary,
    value_lengths,
    to_binary_array,
    with_arrow_columns,
)
from retailtide.llm.packing import (
    PACKED_SCHEMA,
    map_buckets,
    pack_records,
    choose_num_partitions,
)
from retailtide.llm.shared_passages import (
    MIN_WINDOW_BYTES,
    SEGMENT_WINDOWS,
    find_shared_passages,
    hash_substrings,
)
from retailtide.llm.suffix_arrays import (
    MergedWindows,
    compute_lcp_array,
    suffix_array,
    extract_windows,
)
from retailtide.operators.skew import (
    find_hot_keys,
    deduplicate_hot_keys,
    lookup_join,
    salted_join_with_hot_keys,
)
from retailtide.sources.scratch import drop_materialized, materialize

SHARD_BYTES = 1 << 17
GROUP_BYTES = 1 << 21

_TASK_BYTES = 1 << 23
_TYPICAL_ANCHORS_PER_TEXT = 200
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Byte ranges of a text. Ranges with non-null ``bytes`` are unresolved; the rest are to be removed.
_VERDICTS_SCHEMA = "owner bigint, digest bigint, start int, stop int, bytes binary"


def with_repeats_removed(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Add each text's maximal ``removed_spans`` (UTF-8 byte ranges) and remaining ``kept_bytes``.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs in an input
    document with a smaller integer id. With ``whole_characters``, partial characters left at span
    boundaries are dropped too. ``shard_bytes`` and ``group_bytes`` bound task memory and never
    affect the result.

    All rows are returned, and empty input gives empty output. Null text is treated as empty, and
    texts are never truncated. Repeats within a single document are kept. Rows that share an id are
    each evaluated on their own text and are never deduplicated against each other. Rows with a
    null id are excluded from matching.
    """
    if not MIN_WINDOW_BYTES <= min_bytes <= SEGMENT_WINDOWS:
        raise ValueError(
            f"min_bytes must be from {MIN_WINDOW_BYTES} to {SEGMENT_WINDOWS}."
        )
    owner = col(doc_id).cast("bigint").alias("owner")
    content = to_utf8_bytes(text)
    digest = xxhash64(content).alias("digest")
    hot_keys = find_hot_keys(docs.select(owner), ["owner"], _TYPICAL_ANCHORS_PER_TEXT)
    texts = docs.select(owner, digest, content.alias("bytes")).filter(
        col("owner").isNotNull()
    )
    repeats = _repeats(
        deduplicate_hot_keys(texts, hot_keys), min_bytes, shard_bytes, group_bytes
    )
    ranges = repeats.groupBy("owner", "digest").agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )
    rows = docs.select(struct("*").alias("row"), owner, digest)
    with_ranges = salted_join_with_hot_keys(
        rows, ranges, ["owner", "digest"], "left", spark_partition_id(), hot_keys
    )
    deduplicated = with_arrow_columns(
        with_ranges,
        struct(to_utf8_bytes(f"row.{text}").alias("bytes"), "ranges"),
        partial(_cut, whole_characters),
        "removed_spans array<struct<start: int, stop: int>>, kept_bytes binary",
    )
    return unpack_row(
        deduplicated,
        "row",
        {name: col(name) for name in ("removed_spans", "kept_bytes")},
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the duplicate spans found by ``with_repeats_removed`` from each document's text.

    The schema is unchanged and texts remain valid UTF-8. A document whose text is removed entirely
    is dropped. A document with nothing to remove is unchanged, even if its text is null or empty.
    """
    with_spans = with_repeats_removed(
        to_keyed_texts(docs, doc_id, text), min_bytes, whole_characters=True
    )
    is_unchanged = F.size("removed_spans") == 0
    new_text = when(is_unchanged, col("text")).otherwise(
        col("kept_bytes").cast("string")
    )
    return restore_documents(
        with_spans.filter(is_unchanged | (length("kept_bytes") > 0)), text, new_text
    )


def _repeats(
    texts: DataFrame, width: int, shard_bytes: int, group_bytes: int
) -> DataFrame:
    """Return the byte ranges to remove from each text. Ranges may overlap."""
    segments = _segments(texts, width)
    routes = _materialize(find_shared_passages(segments, width))
    passage_bytes = col("stop") - col("start") + (width - 1)
    total_bytes = routes.agg(F.sum(passage_bytes)).first()[0] or 0
    num_partitions = choose_num_partitions(
        texts, max(get_shuffle_partitions(texts), total_bytes // _TASK_BYTES)
    )
    part_bytes = min(group_bytes, max(shard_bytes, total_bytes // num_partitions))
    part_counts = routes.groupBy("home").agg(
        ceil(F.sum(passage_bytes) / part_bytes).alias("parts")
    )
    routes_with_parts = lookup_join(
        routes, part_counts.filter(col("parts") > 1), ["home"], "left", "segment"
    )
    # With billions of segments a few ids collide, and those segments also get each other's routes.
    is_in_bounds = col("start") + width <= length("bytes")
    routed = segments.join(routes_with_parts, "segment").filter(is_in_bounds)
    passages = routed.select(
        xxhash64("home", pmod("segment", "parts")).alias("group"),
        col("parts").isNotNull().alias("split"),
        "owner",
        "digest",
        (col("offset") + col("start")).alias("start"),
        _slice(col("start"), passage_bytes).alias("bytes"),
    )
    sorted_passages = passages.repartition(
        num_partitions, "group"
    ).sortWithinPartitions("group", "owner")
    ranges = _materialize(
        sorted_passages.mapInArrow(
            partial(_deduplicate_shards, width, shard_bytes), _VERDICTS_SCHEMA
        )
    )
    drop_materialized(routes)

    is_resolved = col("bytes").isNull()
    num_windows = ranges.agg(F.sum(length("bytes") - width + 1)).first()[0]
    if not num_windows:
        return ranges
    buckets = max(get_shuffle_partitions(texts), num_windows * width // _TASK_BYTES)
    unresolved = ranges.filter(~is_resolved).repartition(
        choose_num_partitions(texts, buckets), "owner", "start"
    )
    packed_windows = unresolved.mapInArrow(
        partial(_partition_windows, width, buckets), PACKED_SCHEMA
    )
    duplicate_windows = map_buckets(
        packed_windows,
        buckets,
        _window_dtype(width),
        _deduplicate_windows,
        _VERDICTS_SCHEMA,
    )
    return ranges.filter(is_resolved).unionByName(duplicate_windows)


def _segments(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping segments of bounded length, with each window in exactly one."""
    offsets = sequence(lit(0), length("bytes") - width, lit(SEGMENT_WINDOWS))
    return (
        texts.filter(length("bytes") >= width)
        .withColumn("offset", explode(offsets))
        .withColumn("segment", xxhash64("owner", "digest", "offset"))
        .withColumn("bytes", _slice(col("offset"), lit(SEGMENT_WINDOWS + width - 1)))
    )


def _slice(start: Column, size: Column) -> Column:
    return substring("bytes", start + 1, size)


def _materialize(rows: DataFrame) -> DataFrame:
    """Materialize a small result and let Spark free its large upstream shuffles immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _window_dtype(width: int) -> np.dtype:
    fields = {"owner": "<i8", "digest": "<i8", "start": "<i4", "bytes": f"S{width}"}
    return np.dtype(list(fields.items()))


def _partition_windows(width: int, buckets: int, batches: Batches) -> Batches:
    """Explode passages into individual windows and bucket them by content hash."""
    for batch in batches:
        for chunk in ragged.chunks(value_lengths(batch["bytes"]), _TASK_BYTES // width):
            shard = _Shard(batch[chunk], width)
            starts = np.flatnonzero(shard.is_window)
            records = np.empty(len(starts), _window_dtype(width))
            for name in ("owner", "digest", "start"):
                records[name] = shard.per_byte(name)[starts]
            records["start"] += (
                starts - np.repeat(shard.offsets[:-1], shard.sizes)[starts]
            )
            records["bytes"] = extract_windows(shard.data, starts, width)
            yield pack_records(
                records, hash_substrings(shard.data, width)[starts] % buckets
            )


def _deduplicate_windows(records: np.ndarray) -> Batches:
    """Yield removals for windows duplicated across the parts of split groups.

    Each record is a single window, so no suffix array is needed.
    """
    columns = {name: records[name].copy() for name in records.dtype.names}
    sizes = np.full(len(records), columns["bytes"].itemsize)
    columns["bytes"] = to_binary_array(columns["bytes"].view(np.uint8), sizes)
    windows = pa.record_batch(columns)
    yield _build_full_removals(windows.filter(_flag_duplicate_passages(windows)))


def _flag_duplicate_passages(passages: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the passages that are byte-identical to one with a smaller owner id."""
    content_ids = passages["bytes"].dictionary_encode().indices.to_numpy()
    owners = passages["owner"].to_numpy()
    return (
        owners > _min_owner_by_group(owners, content_ids, len(content_ids))[content_ids]
    )


def _min_owner_by_group(
    owners: np.ndarray, numbers: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum owner per group, given group ids below ``num_groups`` in ``numbers``."""
    min_owners = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_owners, numbers, owners)
    return min_owners


def _build_full_removals(passages: pa.RecordBatch) -> pa.RecordBatch:
    stops = passages["start"].to_numpy() + value_lengths(passages["bytes"])
    return pa.record_batch(
        {name: passages[name] for name in ("owner", "digest", "start")}
        | {"stop": stops.astype(np.int32), "bytes": pa.nulls(len(stops), pa.binary())}
    )


@dataclass
class _Shard:
    """Passages concatenated into one byte array, ordered by group and owner."""

    passages: pa.RecordBatch
    width: int

    def __post_init__(self) -> None:
        self.data = flatten_binary(self.passages["bytes"])
        self.sizes = value_lengths(self.passages["bytes"])
        self.offsets = ragged.lengths_to_offsets(self.sizes)
        self.is_window = np.zeros(len(self.data), bool)
        self.is_window[
            ragged.concat_ranges(self.offsets[:-1], self.sizes - self.width + 1)
        ] = True

    def per_byte(self, column: str) -> np.ndarray:
        return np.repeat(
            self.passages[column].to_numpy(zero_copy_only=False), self.sizes
        )

    def equal_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted windows' start offsets, their ids, and one start offset per id.

        Equal windows share an id.
        """
        order, rank = suffix_array(self.data, self.width)
        prefix_ids = np.cumsum(
            compute_lcp_array(self.data, order, rank, self.width) < self.width
        )
        window_slots = np.flatnonzero(self.is_window[order])
        starts = order[window_slots]
        is_first = ragged.run_start_mask(prefix_ids[window_slots])
        return starts, np.cumsum(is_first) - 1, starts.compress(is_first)

    def covered_by(self, window_mask: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        """Return the byte range in the original text covered by each run of flagged windows."""
        starts, counts = ragged.find_runs(window_mask)
        starts, sizes = (
            starts[window_mask[starts]],
            counts[window_mask[starts]] + self.width - 1,
        )
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        text_offsets = (
            self.passages["start"].to_numpy()[rows] + starts - self.offsets[rows]
        )
        content = pa.nulls(len(rows), pa.binary())
        if with_bytes:
            content = to_binary_array(
                self.data[ragged.concat_ranges(starts, sizes)], sizes
            )
        return pa.record_batch(
            {
                "owner": self.passages["owner"].take(rows),
                "digest": self.passages["digest"].take(rows),
                "start": text_offsets.astype(np.int32),
                "stop": (text_offsets + sizes).astype(np.int32),
                "bytes": content,
            }
        )


def _deduplicate_shards(width: int, shard_bytes: int, batches: Batches) -> Batches:
    """Yield the duplicate and unresolved byte ranges of each shard.

    To bound memory, state is kept only for the group that continues into the next shard.
    """
    current_group, merged = None, MergedWindows(width)
    for batch in batches:
        is_duplicate = _flag_duplicate_passages(batch)
        yield _build_full_removals(batch.filter(is_duplicate))
        originals = batch.filter(~is_duplicate)
        for chunk in ragged.chunks(value_lengths(originals["bytes"]), shard_bytes):
            shard = _Shard(originals[chunk], width)
            starts, window_ids, distinct_starts = shard.equal_windows()
            owners = shard.per_byte("owner")[starts]
            min_owners = _min_owner_by_group(owners, window_ids, len(distinct_starts))
            groups = shard.per_byte("group")
            for group in dict.fromkeys([current_group, groups[-1]]):
                if group != current_group:
                    current_group = group
                    merged = MergedWindows(width)
                if group in (groups[0], groups[-1]):
                    in_group = np.zeros(len(distinct_starts), bool)
                    in_group[window_ids.compress((groups == group)[starts])] = True
                    in_group = np.flatnonzero(in_group)
                    min_owners[in_group] = merged.merge(
                        shard.data, distinct_starts[in_group], min_owners[in_group]
                    )
            is_repeated = np.zeros(len(shard.data), bool)
            is_repeated[starts] = owners > min_owners[window_ids]
            yield shard.covered_by(is_repeated, with_bytes=False)
            is_unresolved = shard.is_window & ~is_repeated & shard.per_byte("split")
            if is_unresolved.any():
                yield shard.covered_by(is_unresolved, with_bytes=True)


def _cut(
    whole_characters: bool, slices: Iterator[pa.Array]
) -> Iterator[tuple[list, list]]:
    for rows in slices:
        removed_spans = _merge_overlapping_ranges(rows.field("ranges"))
        kept_bytes = []
        for content, spans in zip(rows.field("bytes").to_pylist(), removed_spans):
            bounds = [0, *(bound for span in spans for bound in span), len(content)]
            pieces = [
                content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            if whole_characters and spans:
                pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
            kept_bytes.append(b"".join(pieces))
        yield removed_spans, kept_bytes


def _merge_overlapping_ranges(ranges: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Sort each row's ranges and merge those that overlap or are adjacent."""
    rows = np.repeat(np.arange(len(ranges)), value_lengths(ranges))
    flat_ranges = ranges.flatten()
    starts, stops = (
        np.sort(rows << 32 | flat_ranges.field(name).to_numpy())
        for name in ("start", "stop")
    )
    is_first = np.ones(len(rows), bool)
    is_first[1:] = starts[1:] > stops[:-1]
    starts = starts[is_first].astype(np.int32)
    stops = stops[np.roll(is_first, -1)].astype(np.int32)
    spans = list(zip(starts.tolist(), stops.tolist()))
    row_offsets = np.searchsorted(rows[is_first], np.arange(len(ranges) + 1)).tolist()
    return [spans[start:stop] for start, stop in pairwise(row_offsets)]

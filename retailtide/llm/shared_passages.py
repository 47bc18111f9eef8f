"""Route the passages of a corpus to shards so that every repeated substring can be found.

A *window* is a fixed-length byte substring starting at some offset. Its *anchor* (a minimizer) is
the smallest hash among its substrings of about two thirds that length, so equal windows have equal
anchors and adjacent windows usually share one. This allows two optimizations, both lossless:

- A window whose anchor appears in no other text segment occurs nowhere else and is not shuffled.
- All other windows are routed to their anchor's *home*, one of the segments containing it. The
  windows of a duplicated passage mostly share a home, so the passage is shuffled as one range.

Shorter anchors would be fewer, but more of them recur by chance as the corpus grows. Each chance
match shuffles a window's length of text and fragments any duplicated passage around it.

Anchors are shuffled as packed records, roughly one per ten bytes of text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from retailtide.llm import ragged
from retailtide.llm.columns import get_shuffle_partitions
from retailtide.llm.frames import Batches, flatten_binary, value_lengths
from retailtide.llm.packing import PACKED_SCHEMA, map_buckets, pack_records
from retailtide.operators.skew import get_rows_per_task

SEGMENT_WINDOWS = 1 << 15
MIN_WINDOW_BYTES = 8

# A run of consecutive windows in one segment. The key holds 31 bits of their anchor, whose other
# bits select the bucket. Once a home is assigned, the key encodes the home and is negative. Key
# collisions between anchors or homes are harmless: they only co-locate more windows.
_RUN_DTYPE = np.dtype(
    [("segment", "<i8"), ("key", "<i4"), ("start", "<u2"), ("stop", "<u2")]
)
_KEY_BITS = 31
_KEY_MASK = (1 << _KEY_BITS) - 1
_PASSAGES_SCHEMA = "segment bigint, home int, start int, stop int"

_HASH_CHUNK_BYTES = 1 << 15
_PACK_CHUNK_BYTES = 1 << 23
_BUCKET_TEXT_BYTES = 1 << 24
_MAX_HOT_ANCHORS = 1 << 20
_SAMPLED_RUNS_PER_HOT_ANCHOR = 25
_HOT_ANCHORS_PER_TASK = 40
_ODD_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def find_shared_passages(segments: DataFrame, width: int) -> DataFrame:
    """Return the window ranges ``[start, stop)`` that each ``segment`` routes to a ``home``.

    ``segments`` has a ``segment`` id and its ``bytes``, with at most ``SEGMENT_WINDOWS`` windows.
    """
    segments = segments.select("segment", "bytes")
    total_bytes = segments.agg(F.sum(F.length("bytes"))).first()[0] or 0
    buckets = max(get_shuffle_partitions(segments), total_bytes // _BUCKET_TEXT_BYTES)
    hot_anchors = _find_hot_anchors(segments, width, total_bytes)
    anchor_runs = segments.mapInArrow(
        partial(_pack_runs_by_anchor, width, hot_anchors, buckets), PACKED_SCHEMA
    )
    routed_runs = map_buckets(
        anchor_runs, buckets, _RUN_DTYPE, partial(_assign_homes, buckets), PACKED_SCHEMA
    )
    return map_buckets(
        routed_runs, buckets, _RUN_DTYPE, _merge_adjacent_runs, _PASSAGES_SCHEMA
    )


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes at every offset. ``length`` must be at least 8."""
    hashes = ragged.sliding_int_view(data, 8)
    covered_bytes = 8
    hashes *= _ODD_MULTIPLIERS[0]
    hashes ^= hashes >> 32
    while covered_bytes < length:
        step = min(covered_bytes, length - covered_bytes)
        combined = hashes[:-step] * pow(
            _ODD_MULTIPLIERS[1], covered_bytes // 8, 1 << 64
        )
        combined += hashes[step:]
        hashes = combined
        covered_bytes = covered_bytes + step
    return hashes


def _find_hot_anchors(segments: DataFrame, width: int, size: int) -> pa.Table:
    """Return the anchors too frequent for a single bucket, sorted ascending, each with a home.

    They are detected from a sample, which only affects where their windows are routed. The
    threshold scales with the corpus size to keep the result bounded.
    """
    max_runs = max(
        get_rows_per_task(segments.sparkSession) // _HOT_ANCHORS_PER_TASK,
        size // _MAX_HOT_ANCHORS,
        3,
    )
    fraction = min(1.0, _SAMPLED_RUNS_PER_HOT_ANCHOR / max_runs)

    def extract_anchors(batches: Batches) -> Batches:
        for anchors, runs in _iter_anchor_runs(width, batches):
            yield pa.record_batch({"anchor": anchors, "segment": runs["segment"]})

    return (
        segments.sample(fraction=fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor bigint, segment bigint")
        .groupBy("anchor")
        .agg(F.min("segment").alias("home"), count("*").alias("runs"))
        .filter(col("runs") > max_runs * fraction)
        .toArrow()
        .sort_by("anchor")
    )


def _pack_runs_by_anchor(
    width: int, hot: pa.Table, buckets: int, batches: Batches
) -> Batches:
    """Bucket runs by anchor. Hot-anchor runs get their home here and are bucketed by segment."""
    home_keys = _encode_home_keys(hot["home"].to_numpy())

    def pack_runs(anchors: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
        hot_positions = pc.index_in(anchors, hot["anchor"])
        hot_rows = np.flatnonzero(hot_positions.is_valid())
        runs["key"][hot_rows] = home_keys[hot_positions.drop_null().to_numpy()]
        bucket_keys = (anchors >> _KEY_BITS).astype(np.uint32)
        bucket_keys[hot_rows] = runs["segment"][hot_rows]
        return pack_records(runs, bucket_keys % buckets)

    return starmap(pack_runs, _iter_anchor_runs(width, batches))


def _encode_home_keys(segment_ids: np.ndarray) -> np.ndarray:
    return ~(segment_ids & _KEY_MASK)


def _assign_homes(buckets: int, runs: np.ndarray) -> Batches:
    """Keep runs whose anchor is in multiple segments, key them by home and bucket by segment."""
    hot_runs = runs.compress(runs["key"] < 0)
    # Sorting keys with the row index packed in is several times faster than ``argsort``.
    sorted_keys = np.sort(runs["key"].astype(np.int64) << 32 | np.arange(len(runs)))[
        len(hot_runs) :
    ]
    is_first = ragged.run_start_mask(sorted_keys >> 32)
    runs = runs.take(
        sorted_keys.compress(~(is_first & np.roll(is_first, -1))) & 0xFFFFFFFF
    )
    group_starts, counts = ragged.find_runs(runs["key"])
    homes = np.minimum.reduceat(runs["segment"], group_starts)
    is_shared = homes != np.maximum.reduceat(runs["segment"], group_starts)
    runs["key"] = np.repeat(_encode_home_keys(homes), counts)
    runs = np.concatenate([hot_runs, runs.compress(np.repeat(is_shared, counts))])
    yield pack_records(runs, runs["segment"] % buckets)


def _merge_adjacent_runs(runs: np.ndarray) -> Batches:
    """Merge adjacent runs with the same home into a single passage."""
    runs = runs.take(ragged.stable_argsort(runs["start"]))
    runs = runs.take(
        ragged.stable_argsort(pc.dictionary_encode(runs["segment"]).indices.to_numpy())
    )
    is_first = ragged.run_start_mask(runs["segment"]) | ragged.run_start_mask(
        runs["key"]
    )
    is_first[1:] |= runs["start"][1:] > runs["stop"][:-1]
    first_runs = runs.compress(is_first)
    stops = np.maximum.reduceat(runs["stop"], np.flatnonzero(is_first))
    yield pa.record_batch(
        {
            "segment": first_runs["segment"],
            "home": first_runs["key"],
            "start": first_runs["start"].astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _iter_anchor_runs(
    width: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield full 64-bit anchors and their window runs, in chunks of bounded size."""
    for batch in batches:
        for chunk in ragged.chunks(value_lengths(batch["bytes"]), _PACK_CHUNK_BYTES):
            yield _compute_anchor_runs(batch[chunk], width)


def _compute_anchor_runs(
    segments: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = ragged.lengths_to_offsets(value_lengths(segments["bytes"]))
    starts = offsets[:-1]
    stops = offsets[1:] - width + 1
    split_mask = np.zeros(offsets[-1], bool)
    split_mask[starts] = split_mask[stops] = True
    bounds, anchors = _find_anchor_boundaries(
        flatten_binary(segments["bytes"]), split_mask, width
    )
    first_runs = np.searchsorted(bounds, starts)
    counts = np.searchsorted(bounds, stops) - first_runs
    run_indices = ragged.concat_ranges(first_runs, counts)
    base_offsets = np.repeat(starts.astype(np.int32), counts)
    anchors = anchors[run_indices]
    runs = np.empty(len(run_indices), _RUN_DTYPE)
    runs["key"] = anchors & _KEY_MASK
    runs["segment"] = np.repeat(segments["segment"].to_numpy(), counts)
    runs["start"] = bounds[run_indices] - base_offsets
    runs["stop"] = bounds[1:][run_indices] - base_offsets
    return anchors, runs


def _find_anchor_boundaries(
    data: np.ndarray, split_mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return run boundaries and anchors, also starting a new run wherever ``split_mask`` is set.

    The data is hashed in chunks that fit in the CPU cache.
    """
    num_windows = len(data) - width + 1
    bounds = []
    anchors = []
    for offset in range(0, num_windows, _HASH_CHUNK_BYTES):
        chunk_anchors = _compute_anchors(
            data[offset : offset + _HASH_CHUNK_BYTES + width - 1], width
        )
        run_starts = np.flatnonzero(
            ragged.run_start_mask(chunk_anchors)
            | split_mask[offset : offset + len(chunk_anchors)]
        )
        bounds.append(offset + run_starts)
        anchors.append(chunk_anchors[run_starts])
    return np.concatenate([*bounds, [num_windows]], dtype=np.int32), np.concatenate(
        anchors
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of the window at every byte offset."""
    anchor_bytes = max(8, width // 12 * 8)
    hashes = hash_substrings(data, anchor_bytes)
    covered_bytes = anchor_bytes
    while covered_bytes < width:
        step = min(covered_bytes - anchor_bytes + 1, width - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes.view(np.int64)

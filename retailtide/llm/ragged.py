"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, in linear time if all are below 65,536."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def chunks(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences whose total length is at most ``max_size``.

    A sequence longer than ``max_size`` gets its own slice.
    """
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def sliding_int_view(data: bytes | np.ndarray, width: int) -> np.ndarray:
    """Read each sliding window of ``width`` bytes as an unsigned little-endian integer."""
    count = max(0, len(data) - width + 1)
    return np.ndarray(count, f"<u{width}", data, strides=(1,)).copy()

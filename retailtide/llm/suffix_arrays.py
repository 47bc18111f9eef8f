"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted windows."""

import numpy as np

from retailtide.llm.ragged import (
    concat_ranges,
    run_start_mask,
    find_runs,
    sliding_int_view,
)

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
MAX_SHARD_BYTES = _FIELD_MASK

_LANE_LENGTH = 7


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets sorted by at least their first ``depth`` bytes, and their ranks.

    Uses the prefix doubling of Larsson and Sadakane (2007). Suffixes with the same first ``h``
    bytes form a group and share a rank. Sorting a group by the ranks ``h`` bytes ahead doubles
    ``h``. A group in which those ranks are all equal, as in a duplicated passage, is skipped.
    Suffixes that are still tied at the end share a prefix of at least ``depth`` bytes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}.")
    keys, sorted_bytes = _encode_prefixes(data)
    order = np.empty(size, np.int64)
    # Rank 0 is reserved for the empty suffix past the end of the data.
    rank = np.zeros(size + depth, np.int32)
    # Indexed by slot in ``order``. A group's size is stored only at its first slot.
    group_ranks = np.empty(size, np.int32)
    group_sizes = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while True:
        keys <<= _FIELD_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & _FIELD_MASK
        group_starts, counts = find_runs(keys >> _FIELD_BITS)
        group_starts = slots[group_starts]
        order[slots], group_sizes[group_starts] = suffixes, counts
        rank[suffixes] = group_ranks[slots] = np.repeat(
            group_starts.astype(np.int32) + 1, counts
        )
        if sorted_bytes >= depth:
            return order, rank[:size]
        step = min(sorted_bytes, depth - sorted_bytes)
        next_ranks = rank[step:].take(order)
        groups_to_split = group_ranks.compress(
            run_start_mask(next_ranks) & ~run_start_mask(group_ranks)
        )
        group_starts = (
            groups_to_split.compress(run_start_mask(groups_to_split)).astype(np.int64)
            - 1
        )
        slots = concat_ranges(group_starts, group_sizes[group_starts])
        suffixes = order[slots]
        keys = group_ranks[slots].astype(np.int64) << _FIELD_BITS | next_ranks[slots]
        sorted_bytes += step


def compute_lcp_array(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``depth``.

    Kasai et al. (2001) visit suffixes in text order, where the LCP drops by at most one per step,
    and resume comparing from that lower bound. To vectorize this, the text is split into short
    lanes that advance in lockstep. A suffix tied with its predecessor needs no comparison and is
    skipped.
    """
    size = len(data)
    untied = np.flatnonzero(order.take(rank - 1) == np.arange(size))
    slots = rank[untied].astype(np.int64) - 1
    predecessors = np.concatenate([[size], order])[slots]
    max_lengths = np.minimum(size - np.maximum(untied, predecessors), depth)
    words = sliding_int_view(np.concatenate([data, np.zeros(depth + 8, np.uint8)]), 8)
    lcp = np.full(size, depth, np.int32)
    match_ends = untied[::_LANE_LENGTH]
    for step in range(_LANE_LENGTH):
        lanes = slice(step, None, _LANE_LENGTH)
        left = untied[lanes].copy()
        right = predecessors[lanes].copy()
        match_lengths = np.maximum(match_ends[: len(left)] - left, 0)
        match_lengths = _extend_lcp(
            words, left, right, match_lengths, max_lengths[lanes].copy()
        )
        lcp[slots[lanes]] = match_lengths
        match_ends = left + match_lengths
    return lcp


def extract_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width``-byte windows at ``starts`` as sortable, searchable NumPy strings."""
    return np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))[starts]


class MergedWindows:
    """A sorted index of the distinct windows merged so far, each with its minimum owner id."""

    def __init__(self, width: int):
        self._windows = np.empty(0, f"S{width}")
        self._owners = np.empty(0, np.int64)

    def merge(
        self, data: np.ndarray, starts: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Upsert a shard's distinct windows by binary search. They must be in sorted order.

        Returns each window's minimum owner id across this shard and all earlier ones.
        """
        windows = extract_windows(data, starts, self._windows.itemsize)
        positions = np.searchsorted(self._windows, windows)
        exists = positions < len(self._windows)
        exists[exists] = self._windows[positions[exists]] == windows[exists]
        min_owners = owners.copy()
        min_owners[exists] = np.minimum(owners[exists], self._owners[positions[exists]])
        self._owners[positions[exists]] = min_owners[exists]
        self._windows = np.insert(self._windows, positions[~exists], windows[~exists])
        self._owners = np.insert(self._owners, positions[~exists], owners[~exists])
        return min_owners


def _encode_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Encode each suffix's leading bytes as one integer key over the shard's alphabet.

    Returns the keys and the number of bytes that each key encodes.
    """
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = max(2, int(alphabet[-1]) + 1)
    symbols = alphabet[data]
    keys, prefix_length = symbols.copy(), 1
    while base ** (prefix_length + 1) <= 1 << 2 * _FIELD_BITS:
        keys *= base
        keys[:-prefix_length] += symbols[prefix_length:]
        prefix_length += 1
    return keys, prefix_length


def _extend_lcp(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lcp: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Extend each suffix pair's LCP from the lower bound ``lcp``, comparing 8 bytes at a time."""
    active_pairs, length = np.arange(len(lcp)), lcp.copy()
    while len(active_pairs):
        diff_bits = words[left + length] ^ words[right + length]
        length += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lcp[active_pairs] = length
        matching = np.flatnonzero(diff_bits == 0)
        matching = matching.compress(
            length[matching] < max_lengths[active_pairs[matching]]
        )
        active_pairs, left, right, length = (
            arr[matching] for arr in (active_pairs, left, right, length)
        )
    return np.minimum(lcp, max_lengths)

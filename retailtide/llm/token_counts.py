"""Count byte-level BPE tokens, with merges vectorized across many pre-tokens.

A batch's uncached pre-tokens are concatenated into one symbol array. In each iteration, every
pre-token merges all occurrences of its own lowest-ranked pair. A pre-token with no merges left is
removed from the array, and its remaining symbols are its tokens.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from retailtide.llm import pretokens, ragged
from retailtide.llm.columns import to_utf8_bytes
from retailtide.llm.frames import with_arrow_columns

# Bytes that a byte-level vocabulary maps to themselves; the rest map, in order, to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PRETOKEN_BATCH_SIZE = 1 << 17
_ID_BITS = 32


@dataclass(frozen=True)
class MergeTable:
    """A tokenizer's merges as sorted arrays, plus its special tokens, which count as one each."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_strings: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> "MergeTable":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if not a plain byte-level BPE."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = tokenizer["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        code_points = [
            0x100 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]
        pairs = np.array(
            [vocab[left] << _ID_BITS | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            byte_ids=np.array([vocab[chr(code)] for code in code_points]),
            pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(pairs), len(merges)).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int64
            ),
            special_strings=tuple(
                token["content"] for token in tokenizer["added_tokens"]
            ),
        )

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Return the token count of each non-empty pre-token after applying all merges."""
        no_merge_rank = len(self.merged_ids)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = sizes.copy()
        active_indices = np.arange(len(pieces))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # Merge rank of each symbol with the next. A piece's last symbol gets a sentinel max rank.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(sizes) - 1] = no_merge_rank + 1
        while len(active_indices):
            starts = np.cumsum(sizes) - sizes
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < no_merge_rank
            keep_mask = np.repeat(is_active, sizes)
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )
            symbols[pair_starts + 1] = self.merged_ids[ranks[pair_starts]]
            keep_mask[pair_starts] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pair_starts + 1] = True
            sizes -= np.diff(
                np.searchsorted(pair_starts, starts), append=len(pair_starts)
            )
            counts[active_indices] = sizes
            active_indices = active_indices[is_active]
            sizes = sizes[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_merged = is_merged[keep_mask]
            stale = np.flatnonzero(
                (is_merged | np.roll(is_merged, -1)) & (ranks <= no_merge_rank)
            )
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _ID_BITS | right
        positions = np.searchsorted(self.pairs, pairs)
        return self.pair_ranks[np.where(self.pairs[positions] == pairs, positions, -1)]


def with_token_counts(
    docs: DataFrame, merges: MergeTable, *, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the full text's token count without added tokens, truncation or padding.

    A special token in the text counts as one, and null or empty text counts as zero. When equal
    pairs overlap, the leftmost is merged. Rows are counted independently, without a shuffle, so
    duplicate rows are preserved and empty input gives empty output.
    """
    return with_arrow_columns(
        docs,
        to_utf8_bytes(text),
        partial(_count_slice_tokens, merges),
        "n_tokens bigint",
    )


def _count_slice_tokens(
    merges: MergeTable, slices: Iterator[pa.Array]
) -> Iterator[list[list[int]]]:
    split_pattern = regex.compile(pretokens.SPLIT_PATTERN)
    longest_first = sorted(merges.special_strings, key=len, reverse=True)
    special_pattern = regex.compile(
        "|".join(map(regex.escape, longest_first)) or "(?!)"
    )
    cache: dict[str, int] = {}
    for texts in slices:
        totals: Counter[int] = Counter()
        buffer, num_buffered = [], 0
        for row, content in enumerate(texts.to_pylist()):
            parts = special_pattern.split(pretokens.decode_utf8(content))
            totals[row] = len(parts) - 1
            for pieces in chain.from_iterable(
                pretokens.pretokenize(split_pattern, part) for part in parts
            ):
                buffer.append((row, pieces))
                num_buffered += len(pieces)
                if num_buffered >= _PRETOKEN_BATCH_SIZE:
                    totals.update(_count_row_tokens(merges, cache, buffer))
                    buffer, num_buffered = [], 0
        totals.update(_count_row_tokens(merges, cache, buffer))
        yield [[totals[row] for row in range(len(texts))]]


def _count_row_tokens(
    merges: MergeTable, cache: dict[str, int], buffer: list[tuple[int, list[str]]]
) -> Counter[int]:
    """Return the token count per row, running BPE only on pre-tokens missing from ``cache``."""
    if len(cache) >= pretokens.REMEMBERED_PRETOKENS:
        cache.clear()
    uncached = set(
        filterfalse(
            cache.__contains__, chain.from_iterable(pieces for _, pieces in buffer)
        )
    )
    cache.update(
        zip(uncached, merges.count(list(map(pretokens.as_bytes, uncached))).tolist())
    )
    totals: Counter[int] = Counter()
    for row, pieces in buffer:
        totals[row] += sum(map(cache.__getitem__, pieces))
    for piece in uncached:
        if len(piece) > pretokens.MAX_CACHED_LENGTH:
            del cache[piece]
    return totals


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), leftmost first."""
    run_starts, counts = ragged.find_runs(pair_starts - np.arange(len(pair_starts)))
    return pair_starts[
        (pair_starts - np.repeat(pair_starts[run_starts], counts)) % 2 == 0
    ]


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or tokenizer.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(name)
            for token in tokenizer["added_tokens"]
            for name in token_options
        )
    )

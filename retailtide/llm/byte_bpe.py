"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding if and only if every adjacent pair is *compatible*, meaning
that BPE encodes the pair's concatenated bytes as that same pair. The encoder therefore never runs
merges on the text. It takes the longest token at each position, found by an Aho-Corasick automaton,
tries shorter ones while the pair is incompatible, and backtracks if none fits. Each prefix has a
unique encoding, so no position is reached twice.
"""

import base64
import struct
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from retailtide.llm import pretokens
from retailtide.llm.columns import to_utf8_bytes
from retailtide.llm.frames import (
    flatten_binary,
    value_lengths,
    to_binary_array,
    with_arrow_columns,
)
from retailtide.llm.ragged import lengths_to_offsets

_PAIR_CACHE_SIZE = 300_000
# Larger than any token id, and odd so that both ids of a packed pair affect its low hash bits.
_PAIR_BASE = 0x9E3779B1
_NO_TOKEN = -1
_TOKEN_ID_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = pretokens.SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str, pattern: str = pretokens.SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` for the full text, treating special tokens as ordinary text.

    The ids are an array or, if ``packed``, little-endian int32 bytes that trainers can memory-map.
    Rows are encoded independently with no shuffle, so duplicates are kept and empty input returns
    no rows. Null or empty text yields no ids. Ties between pairs are merged leftmost first.
    """
    schema = "token_ids binary" if packed else "token_ids array<int>"
    return with_arrow_columns(
        docs, to_utf8_bytes(text), partial(_encode_slices, vocabulary, packed), schema
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode array or packed ids into the binary column ``decoded``; cast it to string for text.

    Empty ids give empty bytes. Null or truncated ids, or any null or unknown id, give null.
    """
    decode_fn = partial(_decode_slices, vocabulary)
    return with_arrow_columns(df, col(token_ids), decode_fn, "decoded binary")


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Like ``encode``, also adding ``n_tokens`` and ``round_trips`` (ids decode to the text)."""
    schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    return with_arrow_columns(
        docs,
        to_utf8_bytes(text),
        partial(_encode_and_verify_slices, vocabulary),
        schema,
    )


class Encoder(dict):
    """Maps a pre-token to its ids as packed 32-bit integers, caching recent results."""

    __slots__ = ("_ranks", "_tokens", "_shorter", "_compatible", "_automaton")

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items() if token}
        self._shorter = {
            rank: self._longest_prefix(token) for rank, token in self._tokens.items()
        }
        self._compatible = _PairCompatibilityCache(ranks, self._tokens)
        # The automaton operates on strings, and Latin-1 maps each byte to one character.
        self._automaton = ahocorasick.Automaton()
        for rank, token in self._tokens.items():
            self._automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self._automaton.make_automaton()

    def __missing__(self, pretoken: str) -> bytes:
        ids = self.ids(pretokens.as_bytes(pretoken))
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(pretoken) <= pretokens.MAX_CACHED_LENGTH:
            if len(self) >= pretokens.REMEMBERED_PRETOKENS:
                self.clear()
            self[pretoken] = packed
        return packed

    def ids(self, piece: bytes) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Matches are ordered by end index, so the last match for a start position is the longest.
        candidates = [_NO_TOKEN] * len(piece)
        for match_end, (rank, offset) in self._automaton.iter(piece.decode("latin-1")):
            candidates[match_end - offset] = rank
        tokens = self._tokens
        longest_prefix = self._shorter
        compatible = self._compatible
        ids, position, end = [_NO_TOKEN], 0, len(piece)
        while position < end:
            token = candidates[position]
            if token == _NO_TOKEN:
                position -= len(tokens[ids.pop()])
                continue
            candidates[position] = longest_prefix[token]
            if compatible[ids[-1] * _PAIR_BASE + token]:
                ids.append(token)
                position += len(tokens[token])
        return ids[1:]

    def _longest_prefix(self, token: bytes) -> int:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )


class _PairCompatibilityCache(dict):
    """Caches whether BPE reproduces a token pair from its bytes, keyed by the packed pair of ids.

    At the start of a pre-token, the first id is ``_NO_TOKEN``.
    """

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]):
        self._ranks, self._tokens = ranks, tokens

    def __missing__(self, packed: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        pair = [
            self._tokens[token_id]
            for token_id in divmod(packed, _PAIR_BASE)
            if token_id != _NO_TOKEN
        ]
        self[packed] = compatible = self._merged(b"".join(pair)) == pair
        return compatible

    def _merged(self, content: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        no_merge_rank = sys.maxsize
        parts = [content[start : start + 1] for start in range(len(content))]
        ranks = [get_rank(pair, no_merge_rank) for pair in map(add, parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], no_merge_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], no_merge_rank)
        return parts


def _encode_slices(
    vocabulary: Vocabulary, packed: bool, slices: Iterator[pa.Array]
) -> Iterator:
    for ids in map(_make_encode_fn(vocabulary), slices):
        yield [ids if packed else _unpack_token_ids(ids)]


def _decode_slices(vocabulary: Vocabulary, slices: Iterator[pa.Array]) -> Iterator:
    for content in map(_make_decode_fn(vocabulary), map(_unpack_token_ids, slices)):
        yield [content]


def _encode_and_verify_slices(
    vocabulary: Vocabulary, slices: Iterator[pa.Array]
) -> Iterator:
    encode_batch = _make_encode_fn(vocabulary)
    decode_batch = _make_decode_fn(vocabulary)
    for texts in slices:
        ids = _unpack_token_ids(encode_batch(texts))
        yield ids, value_lengths(ids), pc.equal(decode_batch(ids), texts)


def _make_encode_fn(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    encoder = Encoder(vocabulary.ranks)
    pattern = regex.compile(vocabulary.pattern)

    def encode_batch(texts: pa.Array) -> pa.Array:
        buffer, offsets = bytearray(), [0]
        for content in texts.to_pylist():
            for pieces in pretokens.pretokenize(
                pattern, pretokens.decode_utf8(content)
            ):
                buffer += b"".join(map(encoder.__getitem__, pieces))
            offsets.append(len(buffer))
        return to_binary_array(np.frombuffer(buffer, np.uint8), np.diff(offsets))

    return encode_batch


def _make_decode_fn(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    tokens = pa.array(map(tokens_by_rank.get, range(unknown_id + 1)), pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(value_lengths(id_lists))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return decode_batch


def _unpack_token_ids(ids: pa.Array) -> pa.Array:
    if pa.types.is_nested(ids.type):
        return ids
    is_invalid = pc.or_(
        ids.is_null(), pa.array(value_lengths(ids) % _TOKEN_ID_DTYPE.itemsize > 0)
    )
    valid_ids = pc.if_else(is_invalid, b"", ids)
    offsets = lengths_to_offsets(value_lengths(valid_ids) // _TOKEN_ID_DTYPE.itemsize)
    return pa.ListArray.from_arrays(
        offsets, flatten_binary(valid_ids).view(_TOKEN_ID_DTYPE), mask=is_invalid
    )

"""Brute-force reference implementations of the corpus operators."""

from collections.abc import Iterable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from retailtide.llm.byte_bpe import Vocabulary
from retailtide.llm.pretokens import vocabulary_path


def make_tiktoken_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def count_tokens(texts: Iterable[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def duplicate_byte_masks(
    docs: list[tuple[int | None, str | None]], width: int
) -> list[np.ndarray]:
    """Return per-document masks of the bytes in windows that also occur under a smaller ID."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - width + 1):
            min_id_by_window.setdefault(content[start : start + width], doc_id)
    masks = [np.zeros(len(content), bool) for _, content in contents]
    for (doc_id, content), mask in zip(contents, masks):
        for start in range(len(content) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[content[start : start + width]] < doc_id
            ):
                mask[start : start + width] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def remove_masked_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    lowered = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_components(
    ids: list[int], fingerprints: list[int], max_distance: int
) -> list[int]:
    """Label each fingerprint with the smallest ID in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    """
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels: dict[int, int] = {}
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in labels:
                labels[row] = ids[root]
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[row]) <= max_distance
                ).tolist()
    return [labels[row] for row in range(len(ids))]


def nearest_neighbors(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    matrix = np.array([vectors[vec_id] for vec_id in candidate_ids])
    query = np.array(vectors[query_id])
    cosines = (
        (matrix * query).sum(axis=1)
        / np.linalg.norm(matrix, axis=1)
        / np.linalg.norm(query)
    )
    return [
        (candidate_ids[row], cosines[row])
        for row in np.lexsort((candidate_ids, -cosines))[:k]
    ]


def find_matching_windows(
    text: str | None,
    item: str | None,
    window: int,
    max_substitutions: int,
    min_item_words: int = 8,
) -> dict[int, int]:
    """Map each matching text window's start to the fewest substitutions to match an item window.

    An item too short for fuzzy matching is treated as a single window and must match exactly.
    """
    text_words, item_words = (
        regex.findall(r"[^\W_]+", (raw or "").lower()) for raw in (text, item)
    )
    if min_item_words <= len(item_words) < window - max_substitutions:
        window, max_substitutions = len(item_words), 0
    text_words, item_words = (
        np.array([pad] * max_substitutions + words + [pad] * max_substitutions)
        for words, pad in ((text_words, "<"), (item_words, ">"))
    )
    if min(len(text_words), len(item_words)) < window:
        return {}
    text_words, item_words = (
        np.lib.stride_tricks.sliding_window_view(words, window)
        for words in (text_words, item_words)
    )
    min_mismatches = (text_words[:, None] != item_words).sum(axis=2).min(axis=1)
    return {
        start - max_substitutions: int(count)
        for start, count in enumerate(min_mismatches)
        if count <= max_substitutions
    }

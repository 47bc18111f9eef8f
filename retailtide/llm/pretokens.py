"""Vocabulary file lookup and pre-tokenization for byte-level BPE."""

import os
import re
from collections.abc import Iterator
from itertools import islice

import regex

# The standard byte-level BPE pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, followed by numbers, added after Unicode 16. The regex package recognizes them, but
# tiktoken and tokenizers treat them as unassigned when splitting text.
_ADDED_SINCE_UNICODE_16 = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ff4-\U00016ff6"
)
# Match one broad range first, so that most characters skip the slower check against the full list.
_POST_UNICODE_16_PATTERN = re.compile(
    f"[\u0558-\U0003ffff](?<=[{_ADDED_SINCE_UNICODE_16}])"
)
_NONCHARACTER = "\uffff"

# Limits for the per-task pre-token cache: the number of entries and the length of each.
REMEMBERED_PRETOKENS = 400_000
MAX_CACHED_LENGTH = 64

_PRETOKEN_CHUNK_SIZE = 1 << 18


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def decode_utf8(content: bytes) -> str:
    """Decode UTF-8 losslessly, so that even invalid bytes round-trip through ``as_bytes``."""
    return content.decode(errors="surrogateescape")


def as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def pretokenize(pattern: "regex.Pattern", text: str) -> Iterator[list[str]]:
    """Yield all pattern matches in chunks of bounded size, using Unicode 16 character classes."""
    masked_text, num_masked = (
        (text, 0)
        if text.isascii()
        else _POST_UNICODE_16_PATTERN.subn(_NONCHARACTER, text)
    )
    if len(text) <= _PRETOKEN_CHUNK_SIZE and not pattern.groups and not num_masked:
        yield pattern.findall(text, concurrent=False)
        return
    matches = (
        text[match.start() : match.end()] for match in pattern.finditer(masked_text)
    )
    while chunk := list(islice(matches, _PRETOKEN_CHUNK_SIZE)):
        yield chunk

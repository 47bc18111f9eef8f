"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1 and -1. Each bit splits the languages into two classes
and has its own binary naive Bayes classifier over the text's hashed byte n-grams. The prediction is
the language whose codeword minimizes the loss against the classifiers' margins, which tolerates a
few misclassified bits. Each bit's loss is weighted by its training accuracy on that language
(Escalera et al., 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from retailtide.llm import ragged
from retailtide.llm.columns import to_utf8_bytes
from retailtide.llm.frames import Batches, sum_over_partitions, with_arrow_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_CHUNK_BYTES = 1 << 18
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_SMOOTHING_PRIOR = 0.5
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_BITS = 48
_RANDOM_CODE_TRIALS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model with per-language ``codewords`` and ``loss_weights``, per-n-gram ``weights``."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def margins(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each bit's log odds, scaled down because a text's n-grams are highly correlated."""
        log_odds = np.einsum("gb->b", self.weights.take(ngrams, axis=0))
        return log_odds.astype(np.float64) / np.sqrt(len(ngrams))

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert each language's weighted logistic loss to a probability using a softmax."""
        losses = (self.loss_weights * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        odds = np.exp((losses.min() - losses) * len(margins))
        return odds / odds.sum()


def fit_language_model(
    docs: DataFrame, *, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model on all labelled documents that contain a letter, without deduplicating rows.

    Counts are aggregated in Spark. Only the model is collected to the driver, and
    ``MAX_LANGUAGES`` bounds its size.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("bytes")
    ).filter(col("lang").isNotNull())
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} different values.")
    counts = sum_over_partitions(
        labelled, partial(_count_ngrams, labels), len(labels), _NUM_BUCKETS + 1
    )
    seen_mask = counts[:, -1] > 0
    languages = tuple(label for label, is_seen in zip(labels, seen_mask) if is_seen)
    codebook = codewords(len(languages))
    model = LanguageModel(
        languages,
        codebook,
        _compute_bit_weights(counts[seen_mask], codebook),
        np.ones(codebook.shape),
    )
    correct_counts = (
        sum_over_partitions(
            labelled, partial(_count_correct_bits, model), *codebook.shape
        )
        + 1
    )
    return replace(
        model, loss_weights=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def with_language_predictions(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", min_lead: float = 0.8
) -> DataFrame:
    """Add ``lang_pred`` for the full text, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_lead``. Ties go to
    the language that sorts first. Null texts and texts without letters are labelled ``und`` and
    ambiguous, with a score of 0, as is every text if the model has no languages. Rows are scored
    independently, so duplicates are preserved and an empty input gives an empty result.
    """
    predict_fn = partial(_predict_slices, model, min_lead)
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_arrow_columns(docs, to_utf8_bytes(text), predict_fn, schema)


def codewords(languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or a well-separated random code for many."""
    if languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, (1 << languages) // 2)
        return 2 * (splits >> np.arange(languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        2 * (np.arange(languages)[:, None] % 2) - 1, _RANDOM_CODE_BITS
    )
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(languages, 1)
        ].max(),
    )


def _hash_ngrams(content: bytes) -> np.ndarray | None:
    """Return the distinct hash buckets of a text's 2- to 4-byte n-grams, or None if no letters."""
    text = content.decode(errors="ignore").lower()
    if not any(map(str.isalpha, text)):
        return None
    normalized = b" " + text.encode().translate(_LETTERS_ONLY_TABLE) + b"   "
    buckets = np.empty(0, np.uint32)
    for start in range(0, len(normalized), _HASH_CHUNK_BYTES):
        windows = ragged.sliding_int_view(
            normalized[start : start + _HASH_CHUNK_BYTES + 3], 4
        )
        buckets = np.append(
            buckets, (windows & _NGRAM_MASKS) * 0x9E3779B1 >> 32 - _BUCKET_BITS
        )
        buckets.sort()
        buckets = buckets.compress(ragged.run_start_mask(buckets))
    return buckets


def _iter_examples(
    languages: list[str], batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for label, content in zip(batch["lang"].to_pylist(), batch["bytes"]):
            if (ngrams := _hash_ngrams(content.as_py())) is not None:
                yield languages.index(label), ngrams


def _count_ngrams(languages: list[str], batches: Batches) -> np.ndarray:
    """Count n-gram document frequencies per language. The last column is the document total."""
    counts = np.zeros((len(languages), _NUM_BUCKETS + 1), np.int32)
    for lang_index, ngrams in _iter_examples(languages, batches):
        counts[lang_index][ngrams] += 1
        counts[lang_index, -1] += 1
    return counts


def _compute_bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio per bit, weighting all languages equally."""
    frequencies = counts[:, :-1] / counts[:, -1:]
    prior = _SMOOTHING_PRIOR / np.sqrt(max(1, counts[:, -1].sum()))
    positive, negative = (
        frequencies.T @ (mask / mask.sum(axis=0))
        for mask in (codebook > 0, codebook < 0)
    )
    return np.ascontiguousarray(
        np.log((positive + prior) / (negative + prior)), np.float32
    )


def _count_correct_bits(model: LanguageModel, batches: Batches) -> np.ndarray:
    correct_counts = np.zeros(model.codewords.shape)
    for lang_index, ngrams in _iter_examples(list(model.languages), batches):
        correct_counts[lang_index] += (
            model.margins(ngrams) * model.codewords[lang_index] > 0
        )
    return correct_counts


def _predict_slices(
    model: LanguageModel, min_lead: float, slices: Iterator[pa.Array]
) -> Iterator:
    for texts in slices:
        yield zip(
            *(_predict(model, min_lead, content) for content in texts.to_pylist())
        )


def _predict(
    model: LanguageModel, min_lead: float, content: bytes
) -> tuple[str, float, bool]:
    if not model.languages or (ngrams := _hash_ngrams(content)) is None:
        return UNDETERMINED, 0.0, True
    probabilities = model.chances(model.margins(ngrams))
    *_, second_score, top_score = sorted([0.0, *probabilities.tolist()])
    return (
        model.languages[probabilities.argmax()],
        top_score,
        top_score - second_score < min_lead,
    )

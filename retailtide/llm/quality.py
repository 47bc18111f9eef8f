"""Document quality classification using logistic regression on hashed word n-grams.

Features are unigrams and bigrams of words and punctuation runs, hashed into a fixed number of
buckets. Each bucket's value is the square root of its relative frequency. One extra feature per
n-gram length measures repetition, so the model can penalize repetitive text regardless of its
content. The score is the sigmoid of the sparse dot product of features and weights.

The model is trained with follow-the-regularized-leader (FTRL; McMahan et al., 2013). Groups of
examples are trained in parallel, and their optimizer states are averaged after each epoch.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from retailtide.llm import frames, ragged
from retailtide.llm.columns import sample_by_hash, to_utf8_bytes
from retailtide.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 30_000

_BUCKET_BITS = 18
# Indices of the two repetition features and the bias, which follow the hashed n-gram buckets.
_SHARED_SLOTS = (1 << _BUCKET_BITS) + np.arange(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NUM_FEATURES = int(_SHARED_SLOTS[-1]) + 1
_TOKEN_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")
_TOKENIZE_CHUNK_BYTES = 1 << 20
_GROUP_EXAMPLES = 2_000
_FEATURES_PER_GROUP = 1 << 23


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate, regularization, epochs and updates per group."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.01
    epochs: int = 2
    updates_per_epoch: int = 6_000

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the model weights from the accumulated adjusted and squared gradients."""
        adjusted_sum, squared_sum = state
        soft_thresholded = np.clip(adjusted_sum, -self.l1, self.l1) - adjusted_sum
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        adjusted_sum, squared_sum = active_state = state.take(indices, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid(_dot(weights, values)) - label) * values
        new_squared_sum = squared_sum + gradient**2
        sigma = (np.sqrt(new_squared_sum) - np.sqrt(squared_sum)) / self.alpha
        state[0][indices] = adjusted_sum + gradient - sigma * weights
        state[1][indices] = new_squared_sum


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    learner: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Train model weights on the full text of at most ``max_examples`` labelled documents.

    Documents are sampled by a hash of their ID. Labels other than 0 and 1, null IDs, and IDs with
    conflicting labels or no matching document are ignored. Rows are deduplicated by ID, keeping the
    first text in byte order. With no training examples, all weights are zero and all scores 0.5.
    """
    texts_df = docs_df.select(
        col(doc_id).alias("id"), to_utf8_bytes(text).alias("bytes")
    )
    parsed_labels_df = labels_df.select(
        col(doc_id).alias("id"), col(label).try_cast("double").alias("label")
    )
    valid_labels_df = (
        parsed_labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(texts_df.select("id"), "id", "left_semi")
    )
    state = np.zeros((2, _NUM_FEATURES))
    with scratch_scope(docs_df.sparkSession):
        sampled_labels_df = sample_by_hash(
            materialize(valid_labels_df), "id", max_examples
        )
        sample_df = texts_df.join(broadcast(sampled_labels_df), "id")
        sample_df = sample_df.groupBy("id", "label").agg(F.min("bytes").alias("bytes"))
        schema = "slots array<int>, values array<float>"
        examples_df = frames.with_arrow_columns(
            sample_df, col("bytes"), _featurize_slices, schema
        )
        examples_df = examples_df.withColumns(
            {"turn": xxhash64("id"), "size": size("slots")}
        )
        examples_df = materialize(examples_df.drop("bytes"))
        required_groups = greatest(
            count("*") / _GROUP_EXAMPLES, F.sum("size") / _FEATURES_PER_GROUP
        )
        groups = examples_df.agg(ceil(required_groups)).first()[0]
        for _ in range(learner.epochs if groups else 0):
            state = state + _compute_mean_update(examples_df, groups, learner, state)
    return learner.weights(state)


def with_quality_scores(
    docs_df: DataFrame,
    weights: np.ndarray,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add a full-text ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Null text is treated as empty, and empty text is scored by the bias alone. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """
    score_fn = partial(_score_slices, weights)
    scored_df = frames.with_arrow_columns(
        docs_df, to_utf8_bytes(text), score_fn, "score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs_df: DataFrame,
    weights: np.ndarray,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Return the documents that score at least ``threshold``, preserving the input schema."""
    packed_df = docs_df.select(struct("*").alias("row"))
    scored_df = with_quality_scores(
        packed_df, weights, text=f"row.{text}", threshold=threshold
    )
    return scored_df.filter(col("predicted") == 1).select("row.*")


def features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature vector as unique indices and their values."""
    unigrams = _hash_tokens(content) * _HASH_MULTIPLIER
    bigrams = np.sort(
        ((unigrams ^ unigrams >> 15)[:-1] + unigrams[1:]) * _HASH_MULTIPLIER
    )
    buckets = np.sort(np.append(unigrams, bigrams) >> 32 - _BUCKET_BITS)
    run_starts, counts = ragged.find_runs(buckets)
    adjacent_repeat_rate, bigram_repeat_rate = (
        np.count_nonzero(ngrams[1:] == ngrams[:-1]) / max(1, len(ngrams))
        for ngrams in (unigrams, bigrams)
    )
    values = np.append(
        np.sqrt(counts / len(buckets)),
        [adjacent_repeat_rate**0.5, bigram_repeat_rate, 1.0],
    )
    return np.append(buckets[run_starts], _SHARED_SLOTS), values


def _hash_tokens(content: bytes) -> np.ndarray:
    hashes, start = [np.empty(0, np.uint32)], 0
    while start < len(content):
        stop = _WHITESPACE_PATTERN.search(
            content, start + _TOKENIZE_CHUNK_BYTES
        ).start()
        hashes.append(
            np.fromiter(
                map(crc32, _TOKEN_PATTERN.findall(content, start, stop)), np.uint32
            )
        )
        start = stop
    return np.concatenate(hashes)


def _compute_mean_update(
    examples_df: DataFrame, groups: int, learner: FtrlConfig, start: np.ndarray
) -> np.ndarray:
    """Train each group for one epoch from the ``start`` state and return the mean state delta."""

    def train_group(group: pa.Table) -> pa.Table:
        state = start.copy()
        examples = [
            (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
            for indices, values, label in zip(
                group["slots"], group["values"], group["label"]
            )
        ]
        for i in np.resize(
            np.argsort(group["turn"].to_numpy()), learner.updates_per_epoch
        ):
            learner.update(state, *examples[i])
        return pa.table(frames.to_sparse_batch(state - start))

    grouped = examples_df.withColumn("group", pmod("turn", lit(groups))).groupBy(
        "group"
    )
    return (
        frames.collect_sparse_sum(
            grouped.applyInArrow(train_group, frames.SPARSE_SCHEMA), *start.shape
        )
        / groups
    )


def _featurize_slices(slices: Iterator[pa.Array]) -> Iterator[tuple[list, list]]:
    for texts in slices:
        indices, values = zip(*map(features, texts.to_pylist()))
        yield [row.astype(np.int32) for row in indices], [
            row.astype(np.float32) for row in values
        ]


def _score_slices(
    weights: np.ndarray, slices: Iterator[pa.Array]
) -> Iterator[list[np.ndarray]]:
    for texts in slices:
        vectors = map(features, texts.to_pylist())
        yield [
            _sigmoid(
                np.array(
                    [_dot(weights[indices], values) for indices, values in vectors]
                )
            )
        ]


def _dot(weights: np.ndarray, values: np.ndarray) -> float:
    return (weights * values).sum()


def _sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))

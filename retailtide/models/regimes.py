"""Detect retail distribution, calm and accumulation regimes with a hidden Markov model.

One model is shared by all tickers and fitted by expectation maximization (Rabiner, 1989). Each bar
has two observed features: log buyer power, and net retail buying as a share of volume. In each
iteration, tasks run the forward-backward algorithm on their own tickers, and Spark sums a few
dozen sufficient statistics from each.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from retailtide.functions.indicators import net_buy_ratio, clipped_log_power

# Ordered by ascending buyer power.
REGIMES = ("distribution", "calm", "accumulation")
OBSERVATION_COLUMNS = ("log_power", "net_buying")

_MIN_VARIANCE = 1e-6
_MIN_WEIGHT = 1e-9


@dataclass(frozen=True)
class RegimeModel:
    """Initial (``starts``) and transition (``moves``) probabilities, and emission parameters.

    Variances are tied across regimes, so regimes differ in direction rather than just in noise.
    ``passes`` is the iteration count. ``converged`` is false if the fit hit the iteration limit
    while still improving.
    """

    starts: np.ndarray
    moves: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    passes: int = 0
    converged: bool = False

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per regime."""
        columns = {"regime": REGIMES, "start_chance": self.starts}
        columns |= {
            f"to_{regime}": self.moves[:, i] for i, regime in enumerate(REGIMES)
        }
        for i, feature in enumerate(OBSERVATION_COLUMNS):
            columns[f"mean_{feature}"] = self.means[:, i]
            columns[f"variance_{feature}"] = np.full(len(REGIMES), self.variances[i])
        columns["passes"] = [self.passes] * len(REGIMES)
        columns["converged"] = [self.converged] * len(REGIMES)
        return spark.createDataFrame(pa.table(columns))


# Start from regimes lasting about two weeks, with buyer power of roughly 0.67, 1 and 1.5.
_INITIAL_MODEL = RegimeModel(
    starts=np.full(3, 1 / 3),
    moves=np.full((3, 3), 0.05) + 0.85 * np.eye(3),
    means=np.array([[-0.4, 0.0], [0.0, 0.0], [0.4, 0.0]]),
    variances=np.array([0.1, 0.1]),
)


def build_flow_series(daily: DataFrame) -> DataFrame:
    """Collect each ticker's observations into a sorted array, bounded at one element per date."""
    bar = struct(
        "date",
        clipped_log_power().alias("log_power"),
        net_buy_ratio().alias("net_buying"),
    )
    return daily.groupBy("ticker").agg(sort_array(collect_list(bar)).alias("bars"))


def learn_regimes(
    series: DataFrame, max_passes: int = 30, tolerance: float = 1e-3
) -> RegimeModel:
    """Fit the model, stopping once the log-likelihood per bar improves by under ``tolerance``."""
    model, log_likelihood = _INITIAL_MODEL, -np.inf
    while model.passes < max_passes and not model.converged:
        stats = _compute_sufficient_stats(series, model)
        if not stats:
            break
        previous = log_likelihood
        log_likelihood = (stats["log_likelihood"] / stats["bars"]).item()
        converged = log_likelihood - previous < tolerance
        model = replace(
            _refit(model, stats), passes=model.passes + 1, converged=converged
        )
    return model


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each bar with its most likely ``regime`` and ``probability``, given the full history.

    ``regime_at_close`` uses no later bars (no look-ahead), so it is safe to backtest on.
    """
    schema = "ticker string, date date, regime string, probability double, regime_at_close string"
    return series.mapInArrow(partial(_label_batches, model), schema)


@dataclass(frozen=True)
class _InferenceResult:
    """Forward-backward output for a batch of tickers, with their bars concatenated.

    ``signs`` holds the observations and ``first_bars`` each ticker's start offset. ``at_close`` and
    ``in_hindsight`` are the filtered and smoothed probabilities, and ``moves`` holds the expected
    transition counts.
    """

    signs: np.ndarray
    first_bars: np.ndarray
    at_close: np.ndarray
    in_hindsight: np.ndarray
    moves: np.ndarray
    log_likelihood: float


def _forward_backward(model: RegimeModel, bars: pa.ListArray) -> _InferenceResult:
    """Run the scaled forward-backward algorithm, vectorized across tickers."""
    flat = bars.flatten()
    observations = np.column_stack(
        [
            flat.field(name).to_numpy(zero_copy_only=False)
            for name in OBSERVATION_COLUMNS
        ]
    )
    lengths = bars.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    step_indices = [offsets[lengths > step] + step for step in range(1, lengths.max())]

    # Missing observations are NaN and drop out of the sum, so they favour no regime.
    squared_z_scores = (observations[:, None] - model.means) ** 2 / model.variances
    log_density = (
        -np.nansum(squared_z_scores + np.log(2 * np.pi * model.variances), axis=2) / 2
    )
    max_log_density = log_density.max(axis=1, keepdims=True)
    emissions = np.exp(log_density - max_log_density)

    forward = np.empty_like(emissions)
    log_likelihood = max_log_density.sum()
    for idx in [offsets, *step_indices]:
        prior = model.starts if idx is offsets else forward[idx - 1] @ model.moves
        scale = (prior * emissions[idx]).sum(axis=1, keepdims=True)
        emissions[idx] /= scale
        forward[idx] = prior * emissions[idx]
        log_likelihood += np.log(scale).sum()

    backward = np.ones_like(emissions)
    transition_counts = np.zeros_like(model.moves)
    for idx in reversed(step_indices):
        weighted_backward = emissions[idx] * backward[idx]
        backward[idx - 1] = weighted_backward @ model.moves.T
        transition_counts += forward[idx - 1].T @ weighted_backward * model.moves
    return _InferenceResult(
        observations,
        offsets,
        forward,
        forward * backward,
        transition_counts,
        log_likelihood,
    )


def _compute_sufficient_stats(
    series: DataFrame, model: RegimeModel
) -> dict[str, np.ndarray]:
    """Return the E-step sufficient statistics by name. Their size is fixed by the model's shape."""
    partial_sums = series.mapInArrow(
        partial(_compute_batch_stats, model), "name string, sums array<double>"
    )
    element_sums = (
        partial_sums.select("name", posexplode("sums"))
        .groupBy("name", "pos")
        .sum("col")
    )
    stats: dict[str, list[float]] = {}
    for name, _, total in sorted(element_sums.collect()):
        stats.setdefault(name, []).append(total)
    return {name: np.array(values) for name, values in stats.items()}


def _compute_batch_stats(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        result = _forward_backward(model, batch["bars"])
        values = np.nan_to_num(result.signs)
        weights = result.in_hindsight.T
        stats = {
            "bars": float(len(values)),
            "log_likelihood": result.log_likelihood,
            "starts": result.in_hindsight[result.first_bars].sum(axis=0),
            "moves": result.moves,
            "counts": weights @ ~np.isnan(result.signs),
            "sums": weights @ values,
            "squares": weights @ values**2,
        }
        yield pa.record_batch(
            {"name": list(stats), "sums": list(map(np.ravel, stats.values()))}
        )


def _refit(model: RegimeModel, stats: dict[str, np.ndarray]) -> RegimeModel:
    """Run the M-step. Add-one smoothing keeps initial and transition probabilities non-zero."""
    counts, sums, squares = (
        stats[name].reshape(model.means.shape) for name in ("counts", "sums", "squares")
    )
    counts = counts.clip(min=_MIN_WEIGHT)
    means = sums / counts
    variances = (squares - means * sums).sum(axis=0) / counts.sum(axis=0)
    order = np.argsort(means[:, OBSERVATION_COLUMNS.index("log_power")], kind="stable")
    start_counts = stats["starts"][order] + 1
    transition_counts = (
        stats["moves"].reshape(model.moves.shape)[np.ix_(order, order)] + 1
    )
    return RegimeModel(
        starts=start_counts / start_counts.sum(),
        moves=transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means=means[order],
        variances=variances.clip(min=_MIN_VARIANCE),
    )


def _label_batches(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    regime_names = pa.array(REGIMES)
    for batch in batches:
        result = _forward_backward(model, batch["bars"])
        yield pa.record_batch(
            {
                "ticker": batch["ticker"].take(pc.list_parent_indices(batch["bars"])),
                "date": batch["bars"].flatten().field("date"),
                "regime": regime_names.take(result.in_hindsight.argmax(axis=1)),
                "probability": result.in_hindsight.max(axis=1).clip(max=1),
                "regime_at_close": regime_names.take(result.at_close.argmax(axis=1)),
            }
        )

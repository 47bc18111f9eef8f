"""K-means clustering of tickers by their average retail trading behaviour."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
)

from retailtide.session import run_concurrently

FEATURES = {
    "mean_buy": "i_buy_per_capita",
    "mean_sell": "i_sell_per_capita",
    "mean_buy_ratio": "i_buy_ratio",
    "mean_sell_ratio": "i_sell_ratio",
}

_TICKERS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4
_CENTRES_SCHEMA = pa.schema(
    {"cluster": "int32", "feature": "string"}
    | dict.fromkeys(("centre", "mean", "scale"), "double")
)


def compute_ticker_features(daily: DataFrame) -> DataFrame:
    """Average the ``FEATURES`` per ticker, dropping tickers with any missing mean."""
    means = (avg(column).alias(feature) for feature, column in FEATURES.items())
    return daily.groupBy("ticker").agg(*means).dropna()


@dataclass(frozen=True)
class TickerClusterModel:
    """Cluster centres in standardized feature space, with the means and scales that define it.

    ``passes`` is the iteration count. ``converged`` is false if the fit hit the iteration limit.
    """

    means: list[float]
    scales: list[float]
    centres: list[list[float]]
    passes: int = 0
    converged: bool = False

    def scaled(self) -> list[Column]:
        """Return the standardized feature columns. A constant feature (scale 0) maps to 0."""
        return [
            (col(feature) - mean) / scale if scale else lit(0.0)
            for feature, mean, scale in zip(FEATURES, self.means, self.scales)
        ]

    def assign(self, habits: DataFrame) -> DataFrame:
        """Add the index of each ticker's nearest centre as ``cluster``."""
        features = self.scaled()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        ).cast("array<double>")
        nearest = array_position(distances, array_min(distances)) - 1
        return habits.withColumn("cluster", nearest.cast("int"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per cluster and feature."""
        rows = [
            dict(zip(_CENTRES_SCHEMA.names, (cluster, *values)))
            for cluster, centre in enumerate(self.centres)
            for values in zip(FEATURES, centre, self.means, self.scales)
        ]
        metadata = {"passes": lit(self.passes), "converged": lit(self.converged)}
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, _CENTRES_SCHEMA)
        ).withColumns(metadata)


def learn_kinds(
    habits: DataFrame, kinds: int = 4, starts: int = 4, max_passes: int = 100
) -> TickerClusterModel:
    """Fit k-means with ``kinds`` clusters, numbered by ascending per-capita buy value.

    ``habits`` holds the per-ticker features. A single initialization can waste centres on a few
    outliers, so ``starts`` seeds are tried and the model with the lowest training cost is kept.
    """
    count, means, scales = habits.agg(
        F.count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    scaler = TickerClusterModel(means, scales, centres=[])
    if count == 0:
        return scaler
    # Initial centres are sampled by position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_PARTITIONS, count // _TICKERS_PER_PARTITION)
    partitioned = habits.repartition(num_partitions, "ticker").sortWithinPartitions(
        "ticker"
    )
    points = partitioned.select(
        array_to_vector(array(*scaler.scaled())).alias("features")
    )
    fit_fns = (
        KMeans(k=kinds, seed=seed, maxIter=max_passes, tol=1e-3).fit
        for seed in range(starts)
    )
    models = run_concurrently(
        habits.sparkSession, *(partial(fit, points) for fit in fit_fns)
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    centres = sorted(c.tolist() for c in best.clusterCenters())
    num_iter = best.summary.numIter
    return TickerClusterModel(
        means, scales, centres, num_iter, converged=num_iter < max_passes
    )

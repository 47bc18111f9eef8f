"""Jobs that backtest the screens and train models on the daily history."""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from retailtide.models import clusters, direction, groups, neighbours, regimes
from retailtide.models.profiles import build_power_profiles
from retailtide.operators import backtests
from retailtide.operators.lists import get_user_list_members
from retailtide.schemas import DAILY_HISTORY, TICKER_LISTS
from retailtide.sources.scratch import materialize
from retailtide.sources.tables import open_store, read_table, read_tables


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns after each screen's historical signals with the market's."""
    return backtests.screen_backtest(read_table(spark, data_dir, DAILY_HISTORY))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user-maintained list as a portfolio, benchmarked against the market."""
    ticker_lists, daily = read_tables(spark, data_dir, TICKER_LISTS, DAILY_HISTORY)
    return backtests.watchlist_performance(ticker_lists, daily)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal counts and forward returns over a grid of screen thresholds."""
    return backtests.threshold_sweep(read_table(spark, data_dir, DAILY_HISTORY))


def queue_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether closing queues persist into the next session, and if strong buying helps."""
    return backtests.queue_follow_through(read_table(spark, data_dir, DAILY_HISTORY))


def power_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-session returns by buyer power decile, ranked within each session."""
    return backtests.power_decile_returns(read_table(spark, data_dir, DAILY_HISTORY))


def flow_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's next-session return on its buyer power."""
    return backtests.flow_return_regression(read_table(spark, data_dir, DAILY_HISTORY))


def similar_flow_tickers(
    spark: SparkSession, data_dir: str, *, top: int = 5, min_similarity: float = 0.75
) -> DataFrame:
    """Find each ticker's nearest neighbours by similarity of retail buyer power over time."""
    profiles = build_power_profiles(read_table(spark, data_dir, DAILY_HISTORY))
    return neighbours.find_nearest_neighbours(profiles, top, min_similarity)


def co_buying_groups(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.6
) -> DataFrame:
    """Group watchlist tickers that are bought together, whose signals are therefore redundant."""
    daily, ticker_lists = read_tables(spark, data_dir, DAILY_HISTORY, TICKER_LISTS)
    return groups.find_co_buying_groups(
        build_power_profiles(daily), get_user_list_members(ticker_lists), min_similarity
    )


def ticker_flow_clusters(
    spark: SparkSession, data_dir: str, *, store: str | None = None, kinds: int = 4
) -> DataFrame:
    """Cluster tickers by retail trading behaviour, so that thresholds can be set per cluster.

    Writes the centroids, feature scaling and convergence status to the store as ``ticker_kinds``.
    """
    features = materialize(
        clusters.compute_ticker_features(
            read_table(spark, data_dir, DAILY_HISTORY, store)
        )
    )
    model = clusters.learn_kinds(features, kinds)
    with open_store(spark, data_dir, store).load() as load:
        load.deliver("ticker_kinds", model.to_frame(spark))
    return model.assign(features)


def ticker_flow_regimes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Fit a regime model on all bars, and label each as retail distribution, calm or accumulation.

    Writes the model, iteration count and convergence status to the store as ``flow_regime_model``.
    """
    series = materialize(
        regimes.build_flow_series(read_table(spark, data_dir, DAILY_HISTORY, store))
    )
    model = regimes.learn_regimes(series)
    with open_store(spark, data_dir, store).load() as load:
        load.deliver("flow_regime_model", model.to_frame(spark))
    return regimes.label_regimes(series, model)


def next_session_direction(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    held_out: int = direction.HELD_OUT_SESSIONS,
) -> DataFrame:
    """Model the probability of a higher next close, and score the latest sessions out of sample.

    Saves the model to the store, and writes its path and holdout metrics to ``direction_quality``.
    """
    daily = read_table(spark, data_dir, DAILY_HISTORY, store)
    training, holdout = direction.split_by_time(daily, held_out)
    with open_store(spark, data_dir, store).load() as load:
        model_path = f"{load.store.root}/_models/direction-{uuid4().hex}"
        direction.fit_direction_model(training).save(model_path)
        predictions = direction.score_direction(
            LogisticRegressionModel.load(model_path), holdout
        )
        metrics = direction.direction_quality(predictions)
        load.deliver("direction_quality", metrics.withColumn("model", lit(model_path)))
    return predictions

"""Test models and approximate algorithms against brute force and synthetic ground truth."""

import itertools
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from retailtide.models import clusters, direction, groups, neighbours, regimes
from retailtide.models.profiles import build_power_profiles
from retailtide.operators.components import connected_components
from retailtide.plans.research import queries as research
from retailtide.schemas import DAILY_HISTORY, TICKER_LISTS
from retailtide.sources.tables import read_table
from retailtide.statements import StatementRegistry
from tests.building import bar, day, make_df, values, write_table
from tests.comparing import run_sql


def make_profiles_df(spark, vectors):
    tickers = [f"T{i:04d}" for i in range(len(vectors))]
    return spark.createDataFrame(
        pa.table({"ticker": tickers, "profile": vectors.tolist()})
    )


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors[:, None] * unit_vectors).sum(axis=2).round(12)


def roc_area(labels, scores):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_profile_covers_latest_market_dates_and_zero_fills_missing_values(spark):
    powers = {69: np.e, 68: 0.0, 67: -1.0, 66: None, 65: 1.0, 10: 1 / np.e, 9: 5.0}
    bars = [
        bar("A", day_number, i_buy_pow=power) for day_number, power in powers.items()
    ]
    bars += [bar("flat", day_number, i_buy_pow=1.0) for day_number in range(70)]
    profiles_df = build_power_profiles(
        make_df(spark, DAILY_HISTORY, bars), min_values=2
    )
    assert values(profiles_df, "ticker", "profile") == [
        ("A", pytest.approx([-1, *[0] * 58, 1]))
    ]


def test_neighbours_match_brute_force_with_duplicates_and_near_duplicates(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 60))
    vectors = np.vstack(
        [
            np.repeat(centroids, 5, axis=0) + 0.5 * rng.normal(size=(200, 60)),
            centroids[0] + 0.05 * rng.normal(size=(150, 60)),
            np.tile(centroids[1], (100, 1)),
        ]
    )
    rng.shuffle(vectors)
    similarities = cosines(vectors) - 2 * np.eye(len(vectors))
    exact_pairs = {
        (ticker_idx, neighbour_idx)
        for ticker_idx, row in enumerate(similarities)
        for neighbour_idx in np.argsort(-row, kind="stable")[:5]
        if row[neighbour_idx] >= 0.75
    }
    result_pdf = neighbours.find_nearest_neighbours(
        make_profiles_df(spark, vectors), block_rows=64
    ).toPandas()

    ticker_idx, neighbour_idx = (
        result_pdf[column].str[1:].astype(int) for column in ("ticker", "neighbour")
    )
    assert len(exact_pairs & set(zip(ticker_idx, neighbour_idx))) >= 0.97 * len(
        exact_pairs
    )
    assert np.allclose(
        result_pdf["similarity"], similarities[ticker_idx, neighbour_idx]
    )
    assert result_pdf["similarity"].min() >= 0.75
    result_pdf = result_pdf.sort_values(
        ["similarity", "neighbour"], ascending=[False, True]
    )
    assert (result_pdf["position"] == result_pdf.groupby("ticker").cumcount() + 1).all()
    assert result_pdf["position"].max() == 5


def test_neighbour_recall_on_sample_data(spark, data_dir):
    top_k_sql = f"""
        SELECT ticker, other FROM ({StatementRegistry().sql("profile_similarities")})
        WHERE ticker <> other AND similarity >= 0.75
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY similarity DESC, other) <= 5
    """
    exact_pairs = set(zip(*run_sql(top_k_sql, data_dir).to_pydict().values()))
    actual_pairs = values(
        research.similar_flow_tickers(spark, data_dir), "ticker", "neighbour"
    )
    assert len(exact_pairs & set(actual_pairs)) >= 0.95 * len(exact_pairs) > 0


def test_lsh_params_bound_bucket_size_and_candidate_pair_fraction():
    num_planes, num_tables = neighbours.choose_lsh_params(10**7, 0.75, 0.95, 1000)
    assert 10**7 / 2**num_planes <= 1000
    assert num_tables / 2**num_planes < 0.01


def test_connected_components_reduces_chain_and_hub_to_star_graphs(strained):
    nodes = [f"T{i:03d}" for i in np.random.default_rng(2).permutation(40)]
    chain, spokes = nodes[:25], nodes[25:]
    pairs = [
        *itertools.pairwise(chain),
        *((max(spokes), spoke) for spoke in spokes if spoke != max(spokes)),
    ]
    edges = pa.table({"ticker": list(map(max, pairs)), "parent": list(map(min, pairs))})
    components_df = connected_components(strained.createDataFrame(edges))
    expected = [
        (node, min(component))
        for component in (chain, spokes)
        for node in component
        if node != min(component)
    ]
    assert values(components_df, "ticker", "parent") == sorted(expected)


def test_groups_match_brute_force_with_duplicates_and_multi_block_list(spark):
    vectors = np.random.default_rng(3).normal(size=(150, 16))
    vectors[::3] = vectors[0]
    vectors[140] = vectors[1]
    watchlists = {"watch_big": range(120), "watch_small": range(110, 145)}
    reachable = np.zeros((150, 150), bool)
    for members in watchlists.values():
        reachable[np.ix_(members, members)] = True
    reachable &= cosines(vectors) >= 0.6
    for _ in range(8):
        reachable = reachable @ reachable
    expected = [
        (f"T{n:04d}", f"T{reachable[n].argmax():04d}", reachable[n].sum())
        for n in range(145)
    ]

    list_rows = [
        {"list_name": name, "ticker": f"T{n:04d}"}
        for name in watchlists
        for n in watchlists[name]
    ]
    groups_df = groups.find_co_buying_groups(
        make_profiles_df(spark, vectors),
        make_df(spark, TICKER_LISTS, list_rows),
        block_rows=25,
    )
    assert values(groups_df, *groups_df.columns) == expected


def test_clusters_are_recovered_regardless_of_row_order(spark, store, tmp_path):
    rng = np.random.default_rng(4)
    centroids = [(10, 10, 0.2), (20, 90, 0.2), (80, 10, 0.9), (90, 90, 0.9)]
    bars = [
        bar(
            f"{label}-{i}",
            i_buy_per_capita=buy + int(rng.integers(5)),
            i_sell_per_capita=sell + int(rng.integers(5)),
            i_buy_ratio=ratio + rng.random() / 20,
            i_sell_ratio=0.1,
        )
        for label, (buy, sell, ratio) in enumerate(centroids)
        for i in range(20)
    ]
    bars.append(bar("no ratios"))
    for subdir, rows in {"forward": bars, "backward": bars[::-1]}.items():
        data_dir = write_table(tmp_path / subdir, DAILY_HISTORY, rows)
        assignments = values(
            research.ticker_flow_clusters(spark, data_dir, store=store.root),
            "ticker",
            "cluster",
        )
        assert [cluster for _, cluster in assignments] == [
            label for label in range(4) for _ in range(20)
        ]
    assert store.read("ticker_kinds").count() == len(centroids) * len(clusters.FEATURES)


def test_cluster_inertia_on_sample_data_is_no_worse_than_quartile_baseline(
    spark, data_dir
):
    clusters_pdf = (
        research.ticker_flow_clusters(spark, data_dir)
        .toPandas()
        .sort_values(["mean_buy", "ticker"])
    )
    features = clusters_pdf[list(clusters.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(clusters_pdf["cluster"]).mean().to_numpy()
    nearest = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert len(centroids) == 4
    assert (nearest == clusters_pdf["cluster"]).mean() >= 0.98
    assert compute_inertia(clusters_pdf["cluster"]) <= compute_inertia(
        np.arange(len(clusters_pdf)) * 4 // len(clusters_pdf)
    )


def test_time_split_does_not_leak_holdout_closes_into_training(spark):
    bars = [bar("A", day_number) for day_number in range(6)] + [
        bar("halted", 0),
        bar("halted", 5),
    ]
    train_df, holdout_df = direction.split_by_time(
        make_df(spark, DAILY_HISTORY, bars), held_out=2
    )
    assert values(train_df, "ticker", "date") == [
        ("A", day(day_number)) for day_number in range(3)
    ]
    assert values(holdout_df, "ticker", "went_up") == [
        ("A", None),
        ("A", False),
        ("halted", None),
    ]


def test_direction_model_learns_synthetic_signal_with_missing_values(
    spark, store, tmp_path
):
    rng, bars = np.random.default_rng(5), []
    for ticker in map(str, range(40)):
        close = 1000
        for day_number, log_power in enumerate(rng.normal(size=60)):
            power = [float(np.exp(log_power)), None, 0.0][
                rng.choice(3, p=[0.9, 0.05, 0.05])
            ]
            bars.append(
                bar(
                    ticker,
                    day_number,
                    close=close if day_number % 17 else None,
                    i_buy_pow=power,
                )
            )
            close += 1 if log_power + rng.normal() < 0 else -1
    data_dir = write_table(tmp_path, DAILY_HISTORY, bars)
    predictions_pdf = research.next_session_direction(
        spark, data_dir, store=store.root
    ).toPandas()

    assert len(predictions_pdf) == 40 * 20
    assert predictions_pdf["probability"].between(0, 1).all()
    labelled_pdf = predictions_pdf.dropna()
    auc = roc_area(labelled_pdf["went_up"].astype(bool), labelled_pdf["probability"])
    metrics = store.read("direction_quality").first()
    assert auc > 0.75
    assert (metrics.bars, metrics.roc_area) == (
        len(labelled_pdf),
        pytest.approx(auc, abs=0.005),
    )
    assert LogisticRegressionModel.load(metrics.model).coefficients[0] < 0


def test_direction_auc_on_sample_data_is_comparable_to_buyer_power_baseline(
    spark, data_dir
):
    predictions_pdf = (
        research.next_session_direction(spark, data_dir).toPandas().dropna()
    )
    labelled_pdf = predictions_pdf.merge(
        pd.read_parquet(f"{data_dir}/daily_history.parquet")
    )
    went_up = labelled_pdf["went_up"].astype(bool)
    assert (
        roc_area(went_up, labelled_pdf["probability"])
        >= roc_area(went_up, labelled_pdf["i_buy_pow"].fillna(1)) - 0.01
    )
    assert ((labelled_pdf["probability"] - went_up) ** 2).mean() <= 0.25


def test_regime_model_recovers_synthetic_regimes(spark, store, tmp_path):
    rng = np.random.default_rng(6)
    bars = []
    true_regimes = {}
    for ticker, length in enumerate([1, 2, *[120] * 25]):
        regime = rng.integers(3)
        for day_number in range(length):
            regime = rng.integers(3) if rng.random() < 0.08 else regime
            power = float(np.exp(rng.normal(0.9 * (regime - 1), 0.4)))
            bars.append(
                bar(
                    str(ticker),
                    day_number,
                    i_buy_pow=power if rng.random() < 0.9 else None,
                )
            )
            true_regimes[str(ticker), day(day_number)] = regimes.REGIMES[regime]
    data_dir = write_table(tmp_path, DAILY_HISTORY, bars)
    labels_pdf = research.ticker_flow_regimes(
        spark, data_dir, store=store.root
    ).toPandas()

    expected = [
        true_regimes[key] for key in zip(labels_pdf["ticker"], labels_pdf["date"])
    ]
    assert len(labels_pdf) == len(true_regimes)
    assert (
        (labels_pdf["regime"] == expected).mean()
        > (labels_pdf["regime_at_close"] == expected).mean()
        > 0.88
    )
    assert labels_pdf["probability"].between(1 / 3, 1).all()
    means = values(store.read("flow_regime_model"), "mean_log_power")
    assert means == pytest.approx([-0.9, 0, 0.9], abs=0.08)


def test_regime_posteriors_match_brute_force_sum_over_state_paths(spark):
    model = regimes.RegimeModel(
        starts=np.array([0.2, 0.5, 0.3]),
        moves=np.array([[0.7, 0.2, 0.1], [0.1, 0.6, 0.3], [0.3, 0.3, 0.4]]),
        means=np.array([[-1.0, 0], [0, 0], [1, 0]]),
        variances=np.array([0.5, 1]),
    )
    powers = [0.25, None, 4.0, 1.0, 2.0]
    state_weights = np.zeros((len(powers), 3))
    for path in itertools.product(range(3), repeat=len(powers)):
        transition_probs = [
            model.moves[transition] for transition in itertools.pairwise(path)
        ]
        path_prob = model.starts[path[0]] * np.prod(transition_probs)
        residuals = [
            np.log(power) - model.means[state, 0]
            for power, state in zip(powers, path)
            if power
        ]
        state_weights[range(len(powers)), path] += path_prob * np.exp(
            -np.sum(np.square(residuals))
        )

    daily_df = make_df(
        spark,
        DAILY_HISTORY,
        [bar("A", n, i_buy_pow=power) for n, power in enumerate(powers)],
    )
    actual = values(
        regimes.label_regimes(regimes.build_flow_series(daily_df), model),
        "date",
        "regime",
        "probability",
    )
    assert actual == [
        (
            day(day_number),
            regimes.REGIMES[row.argmax()],
            pytest.approx(row.max() / row.sum()),
        )
        for day_number, row in enumerate(state_weights)
    ]


def test_fit_reports_non_convergence_at_max_passes(spark, data_dir):
    daily_df = read_table(spark, data_dir, DAILY_HISTORY)
    series_df = regimes.build_flow_series(daily_df)
    features_df = clusters.compute_ticker_features(daily_df)
    for fit in (
        partial(regimes.learn_regimes, series_df),
        partial(clusters.learn_kinds, features_df),
    ):
        unconverged_df = fit(max_passes=1).to_frame(spark)
        assert set(values(unconverged_df, "passes", "converged")) == {(1, False)}
        assert fit().converged

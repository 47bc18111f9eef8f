import math
from collections import defaultdict

import numpy as np
import pytest

from retailtide.llm import multi_index
from tests.llm import brute_force
from tests.llm.building import make_df, with_colliding_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def search(vectors, queries=None, **options):
    index = multi_index.build_index(vectors)
    neighbours = defaultdict(list)
    for row in sorted(
        multi_index.find_nearest_neighbours(
            index, queries or vectors, **options
        ).collect()
    ):
        neighbours[row.query_id].append(
            (row.vec_id, pytest.approx(row.score, abs=1e-12))
        )
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_visits_each_cell_once_in_order_of_summed_distance():
    first_distances, second_distances = np.random.default_rng(0).random((2, 9))
    expected = np.argsort(np.add.outer(first_distances, second_distances).ravel())
    assert (
        list(multi_index.iter_cells_by_distance(first_distances, second_distances))
        == expected.tolist()
    )


def test_small_budget_reaches_recall_on_held_out_queries_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 15)), 40, axis=0) + rng.normal(
        0, 0.2, (4000, 15)
    )
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, list(vectors.items()), SCHEMA)
    index = multi_index.build_index(df, training_vectors=1000)
    budget = multi_index.calibrate_budget(
        index, index.entries.filter("id % 20 = 1"), 5, 0.97
    )
    assert index.sizes.sum() == 4000
    assert budget < 400

    neighbours_df = multi_index.find_nearest_neighbours(
        index, df.filter("vec_id % 50 = 0"), budget=budget
    )
    actual_pairs = {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    exact_pairs = {
        (q, vec_id)
        for q in range(0, 4000, 50)
        for vec_id, _ in brute_force.nearest_neighbors(vectors, q, 5)
    }
    assert len(actual_pairs & exact_pairs) >= 0.9 * len(exact_pairs)


def test_breaks_ties_between_duplicate_vectors_by_id(strained, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_BLOCK", 7)
    points = np.random.default_rng(2).normal(size=(300, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(strained, list(vectors.items()), SCHEMA)
    assert search(df, df.filter("vec_id % 10 = 0"), recall=1.0) == {
        query_id: brute_force.nearest_neighbors(vectors, query_id, 5)
        for query_id in range(0, 300, 10)
    }


def test_heavily_duplicated_row_is_indexed_and_queried_once(strained):
    df = make_df(strained, [(1, [3.0, 4.0])] * 100 + [(2, [1.0, 0.0])], SCHEMA)
    index = multi_index.build_index(df)
    neighbours_df = multi_index.find_nearest_neighbours(index, df, budget=2)
    assert index.sizes.sum() == 2
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 0.6),
        (2, 1, 1, 0.6),
    ]


def test_handles_edge_case_vectors_duplicate_rows_and_colliding_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [3e200, 4e200]),
        (2, [-1e-300]),
        (3, [0.0, 2.0, 0.0]),
        (3, [0.0, 2.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    assert search(
        with_colliding_columns(make_df(spark, rows, SCHEMA), "vector", "cell", "score")
    ) == {
        1: [(3, 0.8), (2, -0.6)],
        2: [(3, 0.0), (1, -0.6)],
        3: [(1, 0.8), (2, 0.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        search(make_df(spark, rows, SCHEMA), make_df(spark, [(1, [1.0])], SCHEMA)) == {}
    )

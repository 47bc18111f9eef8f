"""Tests for multi-index search under key skew: a third of the distinct synthetic vectors share an ID."""

import numpy as np
import pyarrow as pa
import pytest

from retailtide.llm import multi_index

ROWS, CLUSTERS, HOT_ID = 1500, 10, 1
IDS = np.where(np.arange(ROWS) % 3 == 1, HOT_ID, np.arange(ROWS))


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(CLUSTERS, 16))
    return (
        centroids[rng.integers(CLUSTERS, size=ROWS)] + rng.normal(size=(ROWS, 16)) / 10
    )


@pytest.fixture(scope="module")
def vectors(spark, points):
    return spark.createDataFrame(
        pa.table({"vec_id": IDS, "embedding": points.tolist()})
    )


@pytest.fixture(scope="module")
def index(vectors):
    return multi_index.build_index(vectors)


def test_search_task_returns_only_top_k_matches_per_query(index):
    entries = index.entries.toArrow().combine_chunks()
    matches = multi_index._brute_force_search(
        entries.slice(0, 20), 5, iter(entries.to_batches())
    )
    assert sum(map(len, matches)) == 20 * 5


def test_budget_calibration_uses_nearest_vector_per_id(index):
    queries = index.entries.filter("id % 50 = 0").drop("cell")
    assert multi_index.calibrate_budget(index, queries, 5, 0.97) < ROWS / 3


def test_deduplicates_neighbours_by_id_keeping_nearest_vector(index, vectors, points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = []
    for query_id in IDS[IDS % 50 == 0].tolist():
        ranked_ids = dict.fromkeys(
            IDS[np.argsort(-unit_vectors @ unit_vectors[query_id])].tolist()
        )
        del ranked_ids[query_id]
        expected += [
            (query_id, rank, vec_id) for rank, vec_id in zip(range(1, 6), ranked_ids)
        ]
    neighbours_df = multi_index.find_nearest_neighbours(
        index, vectors.filter("vec_id % 50 = 0"), budget=ROWS
    )
    assert neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(row[:3] for row in neighbours_df.collect()) == expected

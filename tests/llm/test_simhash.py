import itertools

import numpy as np
import pyarrow as pa
import pytest

from retailtide.llm import pigeonhole, simhash
from retailtide.operators.components import build_star_edges
from tests.building import values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_df,
    with_colliding_columns,
)


def make_fingerprint_chain(rng, length, max_flips):
    """Return fingerprints that each differ from the previous one in up to ``max_flips`` bits."""
    flip_masks = np.bitwise_or.reduce(
        np.int64(1) << rng.integers(64, size=(length, max_flips)), axis=1
    )
    return np.bitwise_xor.accumulate(flip_masks) ^ rng.integers(-(2**63), 2**63)


@pytest.mark.parametrize("size", [1, 4, 5])
def test_fingerprints_match_brute_force_on_edge_case_and_long_texts(size):
    for text in [
        *EDGE_CASE_TEXTS,
        "One TWO\x1fthree É",
        "a b c d e",
        random_text(1, 60_000),
    ]:
        actual = simhash.compute_fingerprint((text or "").encode(), size)
        assert actual % 2**64 == brute_force.fingerprint(text, size)


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = pigeonhole.group_correlated_bits(
        (bit_groups[:, None] == bit_groups).astype(float), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_thresholds_minimize_cost_subject_to_pigeonhole_principle():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    feasible = [
        thresholds
        for thresholds in itertools.product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for row, chosen in enumerate(pigeonhole.optimize_thresholds(costs).T):
        total_costs = [
            costs[range(3), np.add(thresholds, 1), row].sum() for thresholds in feasible
        ]
        assert tuple(chosen) == feasible[np.argmin(total_costs)]


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [pigeonhole.partition_count(10**power, 4) for power in (4, 8, 11)] == [
        4,
        3,
        2,
    ]


@pytest.mark.parametrize(("distance", "partitions"), [(4, 4), (4, 3), (3, 2), (6, 5)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    rng = np.random.default_rng(distance)
    dense_cluster = rng.integers(1 << 9, size=150) << 20
    chains = [
        make_fingerprint_chain(rng, 100, max_flips)
        for max_flips in (distance, distance + 1, distance + 1)
    ]
    fingerprints = np.unique(np.concatenate([dense_cluster, *chains]))
    df = make_df(
        spark,
        [(fingerprint,) for fingerprint in fingerprints.tolist()],
        "fingerprint bigint",
    )
    edges = pigeonhole.find_spanning_edges(df, distance, tile_rows=40).toArrow()

    endpoints = (np.searchsorted(fingerprints, column) for column in edges.columns)
    roots = dict(
        zip(
            *build_star_edges(pa.array(range(len(fingerprints))), *endpoints)
            .to_pydict()
            .values()
        )
    )
    node_ids = list(range(len(fingerprints)))
    expected = brute_force.label_components(node_ids, fingerprints.tolist(), distance)
    assert [roots.get(node_id, node_id) for node_id in node_ids] == expected
    assert len(edges) < 8 * len(fingerprints)


def test_groups_match_brute_force_with_many_exact_and_near_duplicates(strained):
    words = random_text(0, 300).split()
    near_duplicates = [
        " ".join([*words[:position], "changed", *words[position + 1 :]])
        for position in range(0, 300, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[random_text(1, 50)] * 40,
        *(random_text(seed, 30) for seed in range(2, 40)),
    ]
    docs = [*zip(range(len(texts), 0, -1), texts), (1, texts[-1])]
    ids = [row[0] for row in docs]
    fingerprints = [brute_force.fingerprint(row[1]) for row in docs]
    groups_df = simhash.find_near_duplicate_groups(
        make_documents_df(strained, docs), tile_rows=4
    )
    expected = sorted(zip(ids, brute_force.label_components(ids, fingerprints, 4)))
    assert values(groups_df, "doc_id", "component_id") == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30, "abc")
    docs = [
        (3, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_b),
        (5, text_b.upper()),
        (7, None),
        (6, " "),
    ]
    input_df = with_colliding_columns(
        make_documents_df(spark, docs), "fingerprint", "component_id"
    )
    deduplicated_df = simhash.remove_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "fingerprint") for doc_id in (2, 5, 6)
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_keeps_one_copy_of_heavily_duplicated_row(strained):
    expected = [(1, random_text(1, 30)), (3, random_text(2, 30))]
    docs = make_documents_df(
        strained,
        [expected[0], (2, expected[0][1]), (None, expected[0][1])] * 30 + [expected[1]],
    )
    assert values(simhash.remove_near_duplicates(docs), *docs.columns) == expected

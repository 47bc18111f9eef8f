"""Tests for benchmark decontamination. All benchmark items here are synthetic."""

import itertools
import random

import pytest

from retailtide.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    with_contamination,
    remove_contaminated,
)
from tests.building import values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_ignores_extra_columns,
    make_documents_df,
    random_text,
    make_df,
    with_colliding_columns,
)

WORDS = random_text(1, 13, "abcdefghé").split()
BENCHMARK_TEXT = " ".join(WORDS)


def make_benchmark_df(spark, *items):
    return make_df(spark, list(enumerate(items)), "item_id bigint, text string")


def test_matches_any_two_substitutions_but_not_three(spark):
    position_sets = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = (
        " ".join("x" if n in positions else word for n, word in enumerate(WORDS))
        for positions in position_sets
    )
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, BENCHMARK_TEXT),
    )
    assert values(overlaps, "doc_id", "substitutions") == [
        (doc_id, 2) for doc_id in range(78)
    ]


def test_short_items_require_a_full_exact_match(spark):
    seven_words, eight_words, ten_words = (
        random_text(length, length) for length in (7, 8, 10)
    )
    texts = [
        eight_words,
        f"two words {ten_words}",
        f"{eight_words}, {eight_words} and more",
        seven_words,
    ]
    texts += [
        ten_words.rpartition(" ")[0],
        ten_words.replace(ten_words.split()[1], "x"),
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    overlaps = find_benchmark_overlaps(
        docs, make_benchmark_df(spark, seven_words, eight_words, ten_words)
    )
    expected = [(0, 1, 1, 0, 0), (1, 2, 1, 2, 0), (2, 1, 2, 0, 0)]
    assert values(overlaps, *overlaps.columns) == expected


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(13, 2, ("111111",))


@pytest.mark.parametrize("seeds", [SpacedSeeds(), SpacedSeeds(9, 1, ("11011",))])
def test_overlaps_and_their_statistics_match_brute_force(strained, seeds):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 30))) for _ in range(48)]
    docs = list(enumerate(texts[:40] + [texts[0]] * 20))
    items = texts[40:]
    overlaps = find_benchmark_overlaps(
        make_documents_df(strained, docs), make_benchmark_df(strained, *items), seeds
    )
    expected = [
        (doc_id, item_id, len(matches), max(0, min(matches)), min(matches.values()))
        for (doc_id, text), (item_id, item) in itertools.product(docs, enumerate(items))
        if (
            matches := brute_force.find_matching_windows(
                text, item, seeds.window, seeds.substitutions
            )
        )
    ]
    assert expected
    assert values(overlaps, *overlaps.columns) == expected


def test_handles_edge_case_rows_and_overlap_at_end_of_long_text(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(WORDS[:10])),
        (21, "too short an item"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_TEXT),
        (30, BENCHMARK_TEXT),
        (30, BENCHMARK_TEXT),
        (31, ",\n".join(WORDS).upper()),
    ]
    contaminated_rows.append((32, random_text(2, 1_000) * 300 + " " + BENCHMARK_TEXT))
    docs = make_documents_df(spark, clean_rows + contaminated_rows)
    overlaps = find_benchmark_overlaps(
        docs,
        make_benchmark_df(
            spark, None, "", "too short an item", BENCHMARK_TEXT, BENCHMARK_TEXT
        ),
    )
    flagged_df = with_contamination(docs, overlaps).filter("contaminated")
    assert values(flagged_df, "doc_id", "n_items") == [
        (doc_id, 2) for doc_id, _ in contaminated_rows
    ]
    assert values(remove_contaminated(docs, overlaps), "doc_id", "text") == clean_rows


def test_flags_rows_with_skewed_and_null_ids_consistently(strained):
    docs = make_documents_df(
        strained, [(1, BENCHMARK_TEXT), (None, BENCHMARK_TEXT), (2, "clean")] * 30
    )
    overlaps = find_benchmark_overlaps(
        docs, make_benchmark_df(strained, BENCHMARK_TEXT)
    )
    counts_df = (
        with_contamination(docs, overlaps).groupBy("doc_id", "contaminated").count()
    )
    assert values(counts_df, *counts_df.columns) == [
        (None, True, 30),
        (1, True, 30),
        (2, False, 30),
    ]
    assert (
        values(remove_contaminated(docs, overlaps), *docs.columns)
        == [(2, "clean")] * 30
    )


def test_handles_empty_input_and_colliding_columns(spark):
    docs = make_documents_df(spark, [(1, BENCHMARK_TEXT), (2, "clean")])
    items = with_colliding_columns(make_benchmark_df(spark, BENCHMARK_TEXT))
    assert find_benchmark_overlaps(make_documents_df(spark, []), items).collect() == []
    assert (
        remove_contaminated(
            docs, find_benchmark_overlaps(docs, make_benchmark_df(spark))
        ).count()
        == 2
    )
    assert_ignores_extra_columns(
        lambda df: with_contamination(df, find_benchmark_overlaps(df, items)), docs
    )

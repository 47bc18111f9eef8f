import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailtide.llm import substring_dedup
from retailtide.llm.suffix_arrays import MergedWindows, compute_lcp_array, suffix_array
from tests.building import values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_ignores_extra_columns,
    make_documents_df,
    random_text,
)

PERIODIC_BYTES = st.builds(
    bytes.__mul__, st.binary(min_size=1, max_size=9), st.integers(1, 30)
)


def assert_matches_brute_force(spark, docs, width=50, **size_options):
    result_rows = substring_dedup.with_repeats_removed(
        make_documents_df(spark, docs), width, **size_options
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_rows
    ]
    expected = [
        (
            *row,
            brute_force.mask_to_spans(mask),
            brute_force.remove_masked_bytes(row[1], mask),
        )
        for row, mask in zip(docs, brute_force.duplicate_byte_masks(docs, width))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(PERIODIC_BYTES, min_size=1, max_size=4).map(b"".join), st.integers(8, 60)
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(content, depth):
    data = np.frombuffer(content, np.uint8)
    order, rank = suffix_array(data, depth)
    prefixes = [content[start : start + depth] for start in order]
    assert prefixes == sorted(
        content[start : start + depth] for start in range(len(content))
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, order, rank, depth).tolist() == expected_lcp


def test_merging_shards_tracks_min_doc_id_per_window():
    merged = MergedWindows(2)

    def merge(content, doc_ids):
        starts = np.arange(0, len(content), 2)
        return merged.merge(
            np.frombuffer(content, np.uint8), starts, np.array(doc_ids)
        ).tolist()

    assert merge(b"a\x00cc", [5, 6]) == [5, 6]
    assert merge(b"a\x00a cc\xff\xff", [7, 7, 2, 7]) == [5, 7, 2, 7]
    assert merge(b"\x00aa cc", [9, 9, 9]) == [9, 7, 2]


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage = random_text(1, 40, "abcdefg")
    other_passage = random_text(2, 40)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        (-5, passage),
        (1, f"<{passage[:49]}>"),
        (2, f"<{passage[:50]}>"),
        (3, passage[60:110] + passage[:50] + "|" + passage[110:170]),
        (4, other_passage[:100]),
        (5, other_passage[100:]),
        (6, other_passage[75:125]),
        (7, random_text(3, 20) * 3),
        (8, random_text(4, 20) + passage),
        (8, random_text(4, 20) + passage),
        (8, passage + random_text(4, 20)),
        (None, passage + random_text(5, 20)),
        (9, random_text(5, 20)),
    ]
    assert_matches_brute_force(spark, docs)


@pytest.mark.parametrize("width", [8, 21, 50])
def test_matches_brute_force_with_split_groups_skewed_anchors_and_small_shards(
    strained, width
):
    rng = random.Random(width)
    common_text = random_text(0, 60)
    passages = [random_text(seed, 25, "ab") for seed in range(8)]

    def make_text(i):
        if i % 3 == 0:
            return common_text[:i] + "#" + common_text[i:]
        return "".join(rng.choice(passages)[rng.randrange(90) :] for _ in range(3))

    docs = [(rng.randrange(10**12), make_text(i)) for i in range(120)]
    assert_matches_brute_force(
        strained, docs, width, shard_bytes=1500, group_bytes=4000
    )


def test_duplicate_rows_are_processed_once_and_all_returned(strained, monkeypatch):
    first = random_text(1, 20)
    second = random_text(2, 20)
    docs = [(1, first), (2, second + first), (3, second)]
    docs += [(2, first + second), (None, first)] * 60
    input_counts = []
    original_repeats = substring_dedup._repeats

    def spy_on_repeats(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_repeats(texts_df, *args)

    monkeypatch.setattr(substring_dedup, "_repeats", spy_on_repeats)
    assert_matches_brute_force(strained, docs)
    assert input_counts == [4]


def test_finds_repeats_across_segment_boundaries_of_long_texts(spark):
    long_text = random_text(7, 40_000)
    docs = [
        (2, long_text),
        (1, long_text[31_000:33_000]),
        (3, "x" + long_text[5:]),
        (4, "z" * 99_000),
        (0, "z" * 50),
    ]
    assert_matches_brute_force(spark, docs, shard_bytes=40_000)


def test_output_is_valid_utf8_and_fully_duplicated_documents_are_dropped(spark):
    shared_text = random_text(1, 20)
    docs = [
        (1, f"é{shared_text}é"),
        (2, f"aũ{shared_text}èb"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, shared_text),
    ]
    deduplicated_df = substring_dedup.deduplicate_substrings(
        make_documents_df(spark, docs)
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        docs[5],
        docs[0],
        (2, "ab"),
        (4, None),
        (5, ""),
    ]


def test_handles_empty_input_and_colliding_columns(spark):
    assert (
        substring_dedup.deduplicate_substrings(make_documents_df(spark, [])).collect()
        == []
    )
    docs = make_documents_df(spark, [(1, random_text(1, 20)), (2, random_text(1, 30))])
    assert_ignores_extra_columns(substring_dedup.with_repeats_removed, docs)

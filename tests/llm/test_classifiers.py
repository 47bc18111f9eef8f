"""Tests for the language ID and quality classifiers on synthetic languages and junk text."""

import numpy as np
import pytest

from retailtide.llm import language_id, quality
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_ignores_extra_columns,
    make_documents_df,
    random_text,
    make_df,
)

ALPHABETS = {
    "aa": "abcdefgh",
    "bb": "efghijkl",
    "cc": "ijklmnop",
    "dd": "mnopqrst",
    "ee": "qrstuvwx",
    "el": "αβγδεζηθ",
    "fa": "ابپتثجچح",
    "ru": "абвгдежз",
}


def languages(spark, lang_codes, seeds=range(8)):
    rows = [
        (random_text(seed, 60, ALPHABETS[lang]), lang)
        for lang in lang_codes
        for seed in seeds
    ]
    return make_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = make_df(
        spark, [(None, "zz"), ("12 !", "zz"), ("yyy", None)], "text string, lang string"
    )
    return language_id.fit_language_model(
        languages(spark, ["aa", "bb", "cc", "fa"]).union(invalid_df)
    )


@pytest.mark.parametrize(
    ("count", "least"), [(2, 1), (4, 4), (6, 16), (7, 20), (100, 10)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count, least):
    codebook = language_id.codewords(count)
    assert (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= least
    assert (np.abs(codebook.sum(axis=0)) < count).all()


def test_corrects_single_bit_errors_and_splits_probability_on_ties(model):
    for language, codeword in enumerate(model.codewords):
        for flip_mask in np.eye(len(codeword)):
            assert (
                model.chances(3 * codeword * (1 - 2 * flip_mask)).argmax() == language
            )
    tied_probabilities = model.chances(2.0 * (model.codewords[0] + model.codewords[1]))
    assert tied_probabilities[:2] == pytest.approx([0.5, 0.5], abs=0.01)


def test_classifies_unseen_texts_across_many_languages(spark):
    fitted_model = language_id.fit_language_model(languages(spark, ALPHABETS))
    rows = language_id.with_language_predictions(
        languages(spark, ALPHABETS, [50, 51]), fitted_model
    ).collect()
    assert [(row.lang_pred, row.ambiguous) for row in rows] == [
        (row.lang, False) for row in rows
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_ambiguous(
    spark, model
):
    digit_prefixed_text = "7 " * 400_000 + random_text(9, 50, ALPHABETS["fa"])
    texts = [digit_prefixed_text, "日本語", *EDGE_CASE_TEXTS]
    predictions_df = language_id.with_language_predictions(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    rows = values(predictions_df, "doc_id", "lang_pred", "score", "ambiguous")
    assert model.languages == ("aa", "bb", "cc", "fa")
    assert (rows[0][1], rows[0][3], rows[1][3]) == ("fa", False, True)
    for text, (_, language, score, _) in zip(texts, rows, strict=True):
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
        assert 0 <= score <= 1


@pytest.mark.parametrize(
    ("names", "expected"), [([], ("und", 0.0)), (["aa"], ("aa", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, names, expected):
    fitted_model = language_id.fit_language_model(languages(spark, names))
    predictions_df = language_id.with_language_predictions(
        make_documents_df(spark, [(1, "words")]), fitted_model
    )
    assert values(predictions_df, "lang_pred", "score") == [expected]


def make_labeled_text(seed):
    """Return a synthetic text and its label: 1 for prose, 0 for a menu or a repeated word."""
    words = random_text(seed, 40).split()
    variants = (
        " the ".join(words) + ".",
        " of ".join(words) + ".",
        " | ".join(words),
        f"{words[0]} " * 60,
    )
    return variants[seed % 4], int(seed % 4 < 2)


def make_labeled_tables(spark, seeds):
    labels = make_df(
        spark,
        [(seed, make_labeled_text(seed)[1]) for seed in seeds],
        "doc_id bigint, quality int",
    )
    return (
        make_documents_df(
            spark, [(seed, make_labeled_text(seed)[0]) for seed in seeds]
        ),
        labels,
    )


@pytest.fixture(scope="module")
def weights(spark):
    return quality.fit_quality_model(*make_labeled_tables(spark, range(40)))


def test_ftrl_update_matches_published_formulas():
    ftrl = quality.FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=1)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([0, 2]), np.array([2.0, 0.2]), 1)
    assert state == pytest.approx(np.array([[-1, 0, -0.1], [1, 0, 0.01]]))
    assert ftrl.weights(state) == pytest.approx([0.8 / 5, 0, 0])


def test_quality_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, weights):
    docs, _ = make_labeled_tables(spark, range(100, 140))
    filtered_df = quality.filter_by_quality(
        docs.withColumn("score", docs.doc_id), weights
    )
    assert values(filtered_df, "score") == [
        seed for seed in range(100, 140) if make_labeled_text(seed)[1]
    ]


def test_parallel_training_groups_produce_an_accurate_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "_GROUP_EXAMPLES", 20)
    fitted_weights = quality.fit_quality_model(
        *make_labeled_tables(spark, range(90)), max_examples=60
    )
    scored_df = quality.with_quality_scores(
        make_labeled_tables(spark, range(100, 120))[0], fitted_weights
    )
    assert values(scored_df, "doc_id", "predicted") == [
        (n, make_labeled_text(n)[1]) for n in range(100, 120)
    ]


def test_invalid_labels_and_duplicate_rows_do_not_change_the_model(spark, weights):
    docs, labels = make_labeled_tables(spark, range(40))
    extra_docs = make_documents_df(
        spark, [(None, "no id"), (50, "disputed"), (51, None), (52, "odd label")]
    )
    invalid_labels = make_df(
        spark,
        [(None, 1), (50, 0), (50, 1), (51, None), (52, 7), (53, 1)],
        "a bigint, b int",
    )
    refitted_weights = quality.fit_quality_model(
        docs.union(extra_docs).union(docs), labels.union(invalid_labels).union(labels)
    )
    assert refitted_weights == pytest.approx(weights)


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, weights):
    texts = [make_labeled_text(0)[0] * 5 + " spam" * 500_000, *EDGE_CASE_TEXTS]
    scored_df = quality.with_quality_scores(
        make_documents_df(spark, list(enumerate(texts))), weights
    )
    _, scores = zip(*values(scored_df, "doc_id", "score"))
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] < 0.3
    assert scores[1] == scores[2] == pytest.approx(1 / (1 + np.exp(-weights[-1])))


def test_untrained_model_scores_one_half(spark):
    untrained_weights = quality.fit_quality_model(*make_labeled_tables(spark, []))
    scored_df = quality.with_quality_scores(
        make_documents_df(spark, [(1, "any")]), untrained_weights, threshold=0.5
    )
    assert values(scored_df, "score", "predicted") == [(0.5, 1)]


def test_handles_empty_input_and_colliding_columns(spark, model, weights):
    for operator in (
        lambda docs: language_id.with_language_predictions(docs, model),
        lambda docs: quality.with_quality_scores(docs, weights),
    ):
        assert operator(make_documents_df(spark, [])).collect() == []
        assert_ignores_extra_columns(
            operator, make_documents_df(spark, [(1, "abc"), (1, "abc"), (None, None)])
        )

"""Test encoding, decoding and token counting against the tiktoken and tokenizers libraries."""

import dataclasses
import random
import sys

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from retailtide.llm import byte_bpe, pretokens, token_counts
from retailtide.llm.corpus import load_default_vocabulary
from retailtide.llm.pretokens import vocabulary_path
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_ignores_extra_columns,
    make_documents_df,
    random_text,
    make_df,
)

LONG_TEXTS = [
    random_text(1, 2_000) * 200,
    "z" * 100_000,
    random_text(2, 4_000).replace(" ", ""),
]
RECENT_UNICODE_TEXT = "\u088f's \U000323b0'll a\ua7ceb 1\U00011de0't \uffff's"
TEXTS = [*EDGE_CASE_TEXTS, *LONG_TEXTS, RECENT_UNICODE_TEXT]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def merges():
    return token_counts.MergeTable.read(vocabulary_path("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_backtracking_encoder_matches_tiktoken(file):
    whole_text_vocab = byte_bpe.Vocabulary.read(
        vocabulary_path(file), pattern=r"(?s).+"
    )
    encoder = byte_bpe.Encoder(whole_text_vocab.ranks)
    reference_encoder = brute_force.make_tiktoken_encoder(whole_text_vocab)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.text(min_size=1) | st.text("aeinrst -=", min_size=1, max_size=80))
    def assert_encodings_match(text):
        assert list(encoder.ids(text.encode())) == reference_encoder.encode_ordinary(
            text
        )

    assert_encodings_match()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_vocab = byte_bpe.Vocabulary({bytes([byte]): byte for byte in range(256)}, kind)
    expected_chars = bytes(
        brute_force.make_tiktoken_encoder(byte_vocab).encode_ordinary(text)
    ).decode()
    actual_chars = set().union(*pretokens.pretokenize(regex.compile(kind), text))
    assert actual_chars ^ set(expected_chars) == set()


def test_backtracks_when_longest_match_is_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    encoder = byte_bpe.Encoder(ranks)
    assert list(encoder.ids(b"abc")) == [ord("a"), 256]
    assert list(encoder.ids(b"xyz")) == [258]
    assert list(encoder.ids(b"xyzab")) == [*b"xyz", 257]


def test_encoder_cache_size_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED_PRETOKENS", 10)
    encoder = byte_bpe.Encoder(vocabulary.ranks)
    for word in random_text(3, 99).split():
        assert np.frombuffer(encoder[word], "<i4").tolist() == encoder.ids(
            word.encode()
        )
    assert len(encoder) <= 10


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    reference_encoder = brute_force.make_tiktoken_encoder(vocabulary)
    encoded_df = byte_bpe.encode_and_verify(
        make_documents_df(spark, list(enumerate(TEXTS))), vocabulary
    )
    columns = encoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert columns["token_ids"] == [
        reference_encoder.encode_ordinary(text or "") for text in TEXTS
    ]
    assert columns["n_tokens"] == list(map(len, columns["token_ids"]))
    assert columns["text"] == TEXTS
    assert all(columns["round_trips"])


def test_invalid_utf8_is_counted_and_round_trips(spark, vocabulary, merges):
    # Synthetic text, deliberately corrupted for this test.
    invalid_df = spark.range(1).select(
        lit(b"caf\xc3 \xff\xfe!").cast("string").alias("text")
    )
    encoded_row = (
        byte_bpe.encode_and_verify(invalid_df, vocabulary)
        .select("round_trips", "n_tokens")
        .first()
    )
    count_row = (
        token_counts.with_token_counts(invalid_df, merges).select("n_tokens").first()
    )
    assert tuple(encoded_row) == (True, count_row.n_tokens)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [10**6]]
    tokens_df = make_df(
        spark, list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )
    decoded = byte_bpe.decode(tokens_df, vocabulary).toArrow().sort_by("n")["decoded"]
    assert decoded.to_pylist() == [b"ab", b"", None, None, None, None]


def test_packed_ids_decode_unless_truncated(spark, vocabulary):
    encoded_row = byte_bpe.encode(
        make_documents_df(spark, [(0, "a!")]), vocabulary, packed=True
    ).first()
    assert encoded_row.token_ids == bytes([64, 0, 0, 0, 0, 0, 0, 0])
    packed_ids = [encoded_row.token_ids[:-1], encoded_row.token_ids, b"", None]
    tokens_df = make_df(spark, list(enumerate(packed_ids)), "n int, token_ids binary")
    decoded = byte_bpe.decode(tokens_df, vocabulary).toArrow().sort_by("n")["decoded"]
    assert decoded.to_pylist() == [None, b"a!", b"", None]


def test_edge_case_and_long_text_counts_match_tokenizers_library(spark, merges):
    counts_df = token_counts.with_token_counts(
        make_documents_df(spark, list(enumerate(TEXTS))), merges
    )
    counts = counts_df.toArrow().sort_by("doc_id")["n_tokens"].to_pylist()
    assert counts == brute_force.count_tokens(TEXTS)


def test_batched_pretokens_are_merged_independently(merges):
    rng = random.Random(0)
    pieces = [
        "".join(rng.choices("aaaelos", k=rng.randint(1, 40))) for _ in range(2_000)
    ]
    counts = merges.count([piece.encode() for piece in pieces])
    assert counts.tolist() == brute_force.count_tokens(pieces)


def test_special_tokens_count_as_plain_text_when_disabled(spark, merges):
    docs_df = make_documents_df(spark, [(None, "<|endoftext|>")])
    merge_tables = merges, dataclasses.replace(merges, special_strings=())
    assert [
        token_counts.with_token_counts(docs_df, table).first().n_tokens
        for table in merge_tables
    ] == [1, 7]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.MergeTable.read(vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})


def test_handles_empty_input_and_column_name_collisions(spark, vocabulary, merges):
    for operator in (
        lambda df: byte_bpe.encode_and_verify(df, vocabulary),
        lambda df: token_counts.with_token_counts(df, merges),
    ):
        assert operator(make_documents_df(spark, [])).collect() == []
        assert_ignores_extra_columns(
            operator, make_documents_df(spark, [(1, "one"), (1, "one"), (None, None)])
        )

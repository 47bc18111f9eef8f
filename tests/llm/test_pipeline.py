"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from retailtide.llm.corpus import load_default_vocabulary
from tests.llm import brute_force
from tests.llm.building import (
    COLLIDING_COLUMN_NAMES,
    random_text,
    make_df,
    with_colliding_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


def make_sentences(seed, num_words=150):
    return " the ".join(random_text(seed, num_words).split()) + "."


ITEM = make_sentences(900, 12)
PASSAGE = make_sentences(901, 40)
CLEAN_TEXTS = {doc_id: make_sentences(doc_id) for doc_id in range(30)} | {
    30: make_sentences(30, 40_000)
}
JUNK_TEXTS = {
    doc_id: " | ".join(random_text(doc_id, 80).split()) for doc_id in range(40, 60)
}
INJECTED_TEXTS = {
    100: CLEAN_TEXTS[3],
    101: CLEAN_TEXTS[30].replace(" the ", " a ", 1),
    102: f"{make_sentences(102)}<{PASSAGE}>",
    103: f"{make_sentences(103)}[{PASSAGE}]",
    104: f"{make_sentences(104)} {ITEM}",
}


def write_corpus(directory, texts):
    docs = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "n_chars": [None] * len(texts),
    }
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    )
    labeled_ids = [doc_id for doc_id in texts if doc_id < 20 or 40 <= doc_id < 55]
    labels = {
        "doc_id": labeled_ids,
        "quality": [int(doc_id in CLEAN_TEXTS) for doc_id in labeled_ids],
    }
    pq.write_table(pa.table(docs, schema), directory / "documents.parquet")
    pq.write_table(
        pa.table(labels, pa.schema(dict.fromkeys(labels, pa.int64()))),
        directory / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), directory / "benchmark.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS
    )


@pytest.mark.usefixtures("spark")
def test_removes_injected_cases_and_preserves_clean_documents(corpus, tmp_path):
    corpus_pipeline.main(["--data", corpus, "--output", str(tmp_path / "tokens")])
    output = pq.read_table(tmp_path / "tokens").sort_by("doc_id").to_pydict()
    expected = CLEAN_TEXTS | {102: INJECTED_TEXTS[102], 103: f"{make_sentences(103)}[]"}
    encoder = brute_force.make_tiktoken_encoder(load_default_vocabulary())
    assert list(zip(output["doc_id"], output["text"])) == list(expected.items())
    assert output["n_chars"] == list(map(len, expected.values()))
    assert output["token_ids"] == list(map(encoder.encode_ordinary, expected.values()))
    assert all(output["round_trips"])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("simhash_near_dedup", [1, 3]),
        ("suffix_array_dedup", [None, 1, 2, 3, 3]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4]),
        ("byte_level_bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_colliding_columns(
    spark, corpus, name, kept
):
    rows = [
        (None, ITEM),
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[1]),
        (3, CLEAN_TEXTS[1]),
        (4, CLEAN_TEXTS[1]),
    ]
    docs = make_df(spark, [(*row, None, None) for row in rows], SCHEMA)
    docs = with_colliding_columns(
        docs, "score", "fingerprint", "kept_bytes", "contaminated", "decoded"
    )
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, corpus).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert all(
        set(result[column].to_pylist()) == {column}
        for column in (*COLLIDING_COLUMN_NAMES, "score", "decoded")
    )
    ids = sorted(result["doc_id"].to_pylist(), key=lambda doc_id: doc_id or 0)
    # Texts with no words are scored by the bias term alone, so null and empty texts are
    # either both kept or both dropped.
    assert ids == kept or (
        name == "quality_classifier" and ids == [row[0] for row in rows]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []

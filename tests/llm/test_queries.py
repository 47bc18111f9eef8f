"""Check the corpus jobs on sample tables against brute force, libraries and held-out labels."""

from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from retailtide.llm import queries
from retailtide.llm.corpus import load_default_vocabulary
from retailtide.statements import StatementRegistry
from tests.comparing import assert_same_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def column(data_dir):
    def read_column_by_id(table_name, column_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def sha256_hex(content):
    return sha256(content).hexdigest()


def test_token_ids_match_tiktoken_and_round_trip(spark, data_dir, texts):
    encoder = brute_force.make_tiktoken_encoder(load_default_vocabulary())
    token_ids = {
        doc_id: np.array(encoder.encode_ordinary(text), "<u4")
        for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.bpe_round_trip(spark, data_dir)) == {
        doc_id: (
            len(token_ids[doc_id]),
            sha256_hex(token_ids[doc_id]),
            sha256_hex(text.encode()),
        )
        for doc_id, text in texts.items()
    }


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, column):
    labels = column("documents", "lang")
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 3 == 1]
    assert predictions.keys() == labels.keys()
    assert [doc_id for doc_id in labels if predictions[doc_id][0]] == held_out_ids
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        > 0.98
    )


def test_shard_manifest_is_balanced_with_contiguous_slots(spark, data_dir, texts):
    manifest = collect_by_id(queries.document_shards(spark, data_dir))
    assert {doc_id: row[:3] for doc_id, row in manifest.items()} == {
        doc_id: (len(text.encode()) + 16, crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    }
    counts = Counter(row[3] for row in manifest.values())
    assert max(counts.values()) - min(counts[shard] for shard in range(40)) <= 1
    assert {row[3:5] for row in manifest.values()} == {
        (shard, slot) for shard in range(40) for slot in range(counts[shard])
    }


def test_url_verdicts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        expected = pa.table(conn.sql(StatementRegistry().sql("url_verdicts")))
    assert_same_rows(queries.url_verdicts(spark, data_dir).toArrow(), expected)


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, data_dir, texts, column
):
    def normalize(text):
        return " ".join(["", *regex.findall(r"\w+", text.lower()), ""])

    items = list(map(normalize, column("benchmark", "text").values()))
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    assert any(expected.values())
    assert {doc_id: row[0] for doc_id, row in actual.items()} == expected


def test_token_counts_match_tokenizers_library(spark, data_dir, texts):
    counts = brute_force.count_tokens(texts.values())
    assert collect_by_id(queries.document_token_counts(spark, data_dir)) == {
        doc_id: (len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts.items(), counts)
    }


def test_neighbours_meet_recall_target_with_exact_scores(spark, data_dir, column):
    vectors = column("embeddings", "embedding")
    neighbours = defaultdict(list)
    for row in queries.embedding_neighbours(spark, data_dir).orderBy("rank").collect():
        neighbours[row.query_id].append(
            (row.vec_id, pytest.approx(row.score, abs=1e-12))
        )
    assert set(neighbours) == {vec_id for vec_id in vectors if vec_id % 50 == 0}
    hits = [
        pair in neighbours[query_id]
        for query_id in neighbours
        for pair in brute_force.nearest_neighbors(vectors, query_id, 5)
    ]
    assert np.mean(hits) >= 0.95


def test_repeated_substrings_match_brute_force(spark, data_dir, texts):
    masks = brute_force.duplicate_byte_masks(list(texts.items()), 50)
    assert collect_by_id(queries.repeated_substrings(spark, data_dir)) == {
        doc_id: (
            len(mask),
            mask.sum(),
            len(brute_force.mask_to_spans(mask)),
            sha256_hex(brute_force.remove_masked_bytes(text, mask)),
        )
        for (doc_id, text), mask in zip(texts.items(), masks)
    }


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    fingerprints = [brute_force.fingerprint(text) for text in texts.values()]
    component_ids = brute_force.label_components(list(texts), fingerprints, 4)
    assert collect_by_id(queries.near_duplicates(spark, data_dir)) == {
        doc_id: (f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in zip(texts, fingerprints, component_ids)
    }


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, data_dir, texts, column
):
    labels = column("labels", "quality")
    predictions = collect_by_id(queries.quality_scores(spark, data_dir))
    held_out_ids = [doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 0]
    assert [doc_id for doc_id in texts if predictions[doc_id][0]] == held_out_ids
    assert all(
        predicted == (score >= 0.3) for _, score, predicted in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions[doc_id][2] == labels[doc_id]
                for doc_id in held_out_ids
                if doc_id in labels
            ]
        )
        > 0.97
    )

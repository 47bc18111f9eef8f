"""Large-corpus edge cases of substring deduplication, reproduced on small synthetic inputs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, sha2, spark_partition_id

from retailtide.llm import packing, shared_passages, substring_dedup
from tests.llm import brute_force
from tests.llm.building import random_text


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with fewer partitions than buckets and Arrow batches that split buckets."""
    monkeypatch.setattr(packing, "_MOST_PARTITIONS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session


def count_removed_bytes(spark, rows, **size_options):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    deduped_rows = substring_dedup.with_repeats_removed(
        docs_df, **size_options
    ).collect()
    return {
        (row.doc_id, row.text): len(row.text.encode()) - len(row.kept_bytes)
        for row in deduped_rows
    }


def test_distinguishes_texts_with_same_doc_id_despite_hash_collision(spark):
    texts_df = spark.range(300_000).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash(col("text").cast("binary"))).agg(
        F.min("text").alias("copied"), F.max("text").alias("clean")
    )
    _, duplicate_text, unique_text = hash_groups_df.filter("copied != clean").first()
    expected = {(1, duplicate_text): 0, (2, duplicate_text): 64, (2, unique_text): 0}
    assert count_removed_bytes(spark, list(expected)) == expected


def test_handles_id_collision_between_segments_of_different_lengths(spark, monkeypatch):
    original_segments = substring_dedup._segments

    def build_colliding_segments(texts, width):
        return original_segments(texts, width).withColumn(
            "segment", least("owner", lit(2))
        )

    monkeypatch.setattr(substring_dedup, "_segments", build_colliding_segments)
    passage = random_text(0, 40)
    expected = {
        (1, f"{random_text(1, 200)}<{passage}"): 0,
        (2, f"{random_text(2, 200)}[{passage}"): len(passage.encode()),
        (3, random_text(3, 30)): 0,
    }
    assert count_removed_bytes(spark, list(expected)) == expected


def test_buckets_in_same_partition_are_processed_whole_and_separately(narrow):
    batches = [
        packing.pack_records(chunk, chunk % 7) for chunk in np.split(np.arange(700), 10)
    ]
    packed_df = narrow.createDataFrame(pa.Table.from_batches(batches))

    def collect_sorted_records(records):
        yield pa.record_batch({"records": [sorted(records.tolist())]})

    buckets_df = packing.map_buckets(
        packed_df, 7, np.dtype("<i8"), collect_sorted_records, "records array<bigint>"
    )
    rows = buckets_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.records for row in rows) == [
        list(range(bucket, 700, 7)) for bucket in range(7)
    ]
    assert {row.task for row in rows} == {0, 1}


def test_matches_brute_force_with_more_buckets_than_partitions(narrow, monkeypatch):
    monkeypatch.setattr(shared_passages, "_BUCKET_TEXT_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "_TASK_BYTES", 5000)
    docs = [
        (doc_id, f"{random_text(doc_id, 20)} {random_text(100 + doc_id % 3, 30)}")
        for doc_id in range(40)
    ]
    expected = dict(
        zip(docs, (mask.sum() for mask in brute_force.duplicate_byte_masks(docs, 50)))
    )
    assert (
        count_removed_bytes(narrow, docs, shard_bytes=500, group_bytes=1000) == expected
    )


def test_short_repeated_phrases_produce_no_shared_passages(spark):
    texts = [
        f"{random_text(2 * pair + side, 20)}{side}{random_text(1000 + pair, 20, 'abcdefgh')[:31]}{side}"
        + random_text(2000 + 2 * pair + side, 20)
        for pair in range(20)
        for side in range(2)
    ]
    rows = list(enumerate(map(str.encode, texts)))
    segments_df = spark.createDataFrame(rows, "segment bigint, bytes binary")
    assert shared_passages.find_shared_passages(segments_df, 50).count() == 0


def test_exact_duplicates_are_suffix_sorted_once_and_only_first_is_kept(monkeypatch):
    input_sizes = []
    original_suffix_array = substring_dedup.suffix_array

    def suffix_array_spy(data, depth):
        input_sizes.append(len(data))
        return original_suffix_array(data, depth)

    monkeypatch.setattr(substring_dedup, "suffix_array", suffix_array_spy)
    passage = random_text(0, 40).encode()
    base_row = {"group": 1, "split": False, "digest": 0, "start": 7, "bytes": passage}
    rows = [base_row | {"owner": owner} for owner in range(100)]
    rows.append(base_row | {"owner": 100, "bytes": b"#" + passage[:60]})
    result_batches = substring_dedup._deduplicate_shards(
        50, 1000, iter([pa.RecordBatch.from_pylist(rows)])
    )
    removed_spans = {
        (row["owner"], row["start"], row["stop"])
        for batch in result_batches
        for row in batch.to_pylist()
    }
    assert removed_spans == {
        (owner, 7, 7 + len(passage)) for owner in range(1, 100)
    } | {(100, 8, 68)}
    assert sum(input_sizes) == len(passage) + 61


def test_split_group_of_exact_and_near_duplicates_matches_brute_force(spark):
    texts = [random_text(0, 40)]
    for i in range(1, 90):
        source = texts[i // 3]
        texts.append(source if i % 2 else f"{source[: 2 * i]}#{source[2 * i :]}")
    docs = [(i * 37 % 60 - 30, text) for i, text in enumerate(texts)]
    expected = dict(
        zip(docs, (mask.sum() for mask in brute_force.duplicate_byte_masks(docs, 50)))
    )
    assert (
        count_removed_bytes(spark, docs, shard_bytes=700, group_bytes=2000) == expected
    )

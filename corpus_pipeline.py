"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Run it as ``python corpus_pipeline.py --data FOLDER --output NEW_FOLDER``. Each stage takes the
session, the previous stage's output and the data directory. Its result is materialized as
Parquet and read back, so losing an executor recomputes at most part of one stage.

Every stage preserves all input columns, regardless of name, and returns no rows for empty input.
Results depend only on ``doc_id`` and the full ``text``; nulls in other columns pass through.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from retailtide.llm import byte_bpe, decontamination, quality, simhash, substring_dedup
from retailtide.llm.corpus import (
    load_default_vocabulary,
    train_quality_model,
    read_corpus,
)
from retailtide.session import start_session
from retailtide.sources.scratch import drop_materialized, materialize_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.3 on a classifier trained on the dataset's labels.

    Null and empty texts are scored by the bias term alone. With no labels, all documents are kept.
    """
    return quality.filter_by_quality(
        docs, train_quality_model(spark, sf_dir), threshold=0.3
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Drop null ids.

    Texts with no words, including null texts, count as duplicates of each other.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings found in a document with a smaller id, and recompute ``n_chars``.

    Documents whose text is removed entirely are dropped. Null and empty texts are kept unchanged.
    """
    deduped_df = substring_dedup.deduplicate_substrings(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table. Null texts are kept."""
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated(docs, overlaps)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text. Null text is treated as empty.
    """
    return byte_bpe.encode_and_verify(docs, load_default_vocabulary())


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, keeping only the latest stage's output on disk."""
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(PIPELINE_STAGES):
        previous_df = docs
        docs = materialize_steps(lambda: stage(spark, previous_df, sf_dir))
        if stage_index:
            drop_materialized(previous_df)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    run(start_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

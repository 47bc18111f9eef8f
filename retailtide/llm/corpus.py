"""Shared helpers for corpus jobs and pipelines: tables, holdout folds, vocabulary, classifier."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from retailtide.llm.byte_bpe import Vocabulary
from retailtide.llm.pretokens import vocabulary_path
from retailtide.llm.quality import fit_quality_model


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, *, of: int) -> Column:
    """Check if ``doc_id`` is in a fold, by CRC32 so any tool can reproduce it. False for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def load_default_vocabulary() -> Vocabulary:
    return Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken"))


def train_quality_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Fit quality classifier weights on the labels table, holding out a fifth for evaluation."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(0, of=5))
    return fit_quality_model(read_corpus(spark, data_dir, "documents"), train_labels)

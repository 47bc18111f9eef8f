"""Corpus processing jobs, each applying one operator to full tables in a data directory.

They read ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from retailtide.llm import (
    byte_bpe,
    decontamination,
    language_id,
    multi_index,
    quality,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    url_filters,
)
from retailtide.llm.columns import to_utf8_bytes
from retailtide.llm.corpus import (
    load_default_vocabulary,
    in_fold,
    train_quality_model,
    read_corpus,
)
from retailtide.llm.pretokens import vocabulary_path
from retailtide.llm.url_filters import ALLOW, BLOCK, Rule, create_rules_df

# Per-document size of a shard's index entry, in addition to the text.
_RECORD_OVERHEAD_BYTES = 16
_DEFAULT_URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(ranks) if ranks else load_default_vocabulary()
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = byte_bpe.encode(docs_df, vocabulary, packed=True).drop("text")
    return byte_bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        floor(length("token_ids") / 4).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs_df = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, of=3)
    )
    model = language_id.fit_language_model(docs_df.filter(~col("held_out")))
    return language_id.with_language_predictions(
        docs_df.select("doc_id", "held_out", "text"), model
    ).drop("text")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Build a manifest of each document's shard and slot. Shard counts differ by at most one."""
    content = to_utf8_bytes("text")
    manifest_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # grown_shard is null: with bounded loads, a key's shard in a larger ring depends on all keys.
    return sharding.assign_shards(manifest_df, shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by URL. ``rules`` points to a Parquet table: verdict, host, path."""
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else create_rules_df(spark, _DEFAULT_URL_RULES)
    )
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.classify_urls(pages_df, rules_df).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two changed words."""
    docs_df = read_corpus(spark, data_dir, "documents")
    overlaps_df = decontamination.find_benchmark_overlaps(
        docs_df, read_corpus(spark, data_dir, "benchmark")
    )
    return decontamination.with_contamination(docs_df.select("doc_id"), overlaps_df)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 1024
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    merges = token_counts.MergeTable.read(
        tokenizer or vocabulary_path("byte_bpe_50k.json")
    )
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs_df, merges).select(
        "doc_id",
        _text_byte_length(),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, neighbours: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose ID is a multiple of ``query_every``."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % query_every == 0)
    return multi_index.find_nearest_neighbours(
        multi_index.build_index(vectors_df), queries_df, neighbours
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Measure the text each document repeats from earlier ones, with a digest of the remainder."""
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.with_repeats_removed(docs_df, min_bytes).select(
        "doc_id",
        _text_byte_length(),
        (_text_byte_length() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs_df = read_corpus(spark, data_dir, "documents")
    groups_df = simhash.find_near_duplicate_groups(docs_df, shingle_words, max_bits)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs_df = read_corpus(spark, data_dir, "documents")
    flagged_df = docs_df.select("doc_id", in_fold(0, of=5).alias("held_out"), "text")
    weights = train_quality_model(spark, data_dir)
    return quality.with_quality_scores(flagged_df, weights, threshold=threshold).drop(
        "text"
    )


def _text_byte_length() -> Column:
    return length(to_utf8_bytes("text")).cast("long").alias("n_bytes")

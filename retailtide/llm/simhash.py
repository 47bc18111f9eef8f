"""Near-duplicate document detection with SimHash (Charikar, 2002).

A text's 64-bit fingerprint is the bitwise majority of its word shingle hashes, so texts that share
most shingles differ in few bits. Fingerprints within a given Hamming distance are linked, and each
connected component is a group. Identical fingerprints are deduplicated before the search.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, spark_partition_id, xxhash64
from xxhash import xxh64_intdigest

from retailtide.llm.columns import restore_documents, to_keyed_texts, to_utf8_bytes
from retailtide.llm.frames import with_arrow_columns
from retailtide.llm.pigeonhole import TILE_ROWS, find_spanning_edges
from retailtide.operators.components import connected_components
from retailtide.operators.skew import lookup_join, salted_join
from retailtide.sources.scratch import materialize, materialize_steps

_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")
_SPLIT_CHUNK_BYTES = 1 << 18


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, *, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each full text, as a bigint.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A text that is null or has no words gets
    fingerprint zero. A bit that is set in exactly half of the hashes is left unset.
    """
    fingerprint_fn = partial(_fingerprint_slices, shingle_words)
    return with_arrow_columns(
        docs, to_utf8_bytes(text), fingerprint_fn, "fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    The search is exact: no pair within Hamming distance ``max_bits`` is missed. Texts without
    words form one group. Duplicate rows are preserved, ``component_id`` is null only if every id
    in the group is null, and empty input gives empty output. Only the id and text columns are read.
    """

    def build_groups() -> DataFrame:
        texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
        fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        components = connected_components(
            find_spanning_edges(distinct, max_bits, tile_rows)
        )
        with_parents = distinct.join(components, "fingerprint", "left")
        with_parents = materialize(
            with_parents.withColumn("parent", coalesce("parent", "fingerprint"))
        )
        component_ids = with_parents.groupBy("parent").agg(
            F.min("first").alias("component_id")
        )
        labeled = lookup_join(
            with_parents, component_ids, ["parent"], "inner", "fingerprint"
        )
        labeled = labeled.select("fingerprint", "component_id")
        salt = xxhash64("doc_id", spark_partition_id())
        grouped = lookup_join(fingerprints, labeled, ["fingerprint"], "inner", salt)
        return grouped.select("doc_id", "fingerprint", "component_id")

    return materialize_steps(build_groups)


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group, leaving its columns unchanged.

    Rows that share an id count as one document: if that id is the smallest in a group, one row is
    kept per distinct text. Rows with a null id cannot represent a group and are dropped.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_bits, doc_id=doc_id, text=text
    )
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    keyed_texts = to_keyed_texts(docs, doc_id, text)
    canonical_docs = salted_join(
        keyed_texts, canonical_ids, ["doc_id"], "left_semi", spark_partition_id()
    )
    return restore_documents(
        canonical_docs.dropDuplicates(["doc_id", "text"]), text, col("text")
    )


def compute_fingerprint(content: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(content, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(content: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, in chunks of bounded size."""
    words: list[bytes] = []
    start = num_words = 0
    while start < len(content):
        stop = _WHITESPACE_PATTERN.search(content, start + _SPLIT_CHUNK_BYTES).start()
        new_words = content[start:stop].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = stop
        num_words = num_words + len(new_words)
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])


def _fingerprint_slices(
    shingle_words: int, slices: Iterator[pa.Array]
) -> Iterator[list]:
    for texts in slices:
        yield [
            [
                compute_fingerprint(content, shingle_words)
                for content in texts.to_pylist()
            ]
        ]

"""Skew-aware joins and shuffles for data where a single key holds a large share of the rows.

Two session configs control them: ``spark.sql.autoBroadcastJoinThreshold`` sets the maximum
broadcast size, and ``spark.retailtide.rowsPerTask`` sets the row count above which a key is hot.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from retailtide.sources.files import Files
from retailtide.sources.scratch import is_materialized, materialize

ROWS_PER_TASK_SETTING = "spark.retailtide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Cap the number of hot keys, since they are broadcast.
_MOST_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100
_MAX_FOOTER_READS = 16
# Up to this group size, shuffling raw rows once costs no more than shuffling aggregates twice.
_SPARSE_GROUP_SIZE = 2


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold.

    Uses Spark's estimate, which is based on source file sizes and ignores filters and aggregates.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def measured(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame for accurate size statistics, unless it is already broadcastable."""
    return (
        rows if is_materialized(rows) or is_broadcastable(rows) else materialize(rows)
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> DataFrame | None:
    """Return the keys too large for one task with their ``_tasks`` counts, or ``None`` if none are.

    Each row is weighted by ``fan_out``. Counts are sampled, which affects only how work is
    distributed, never the results. The output is materialized so every consumer sees the same keys.
    If there are more than ``_MOST_HOT_KEYS``, the per-task threshold is raised to a level that at
    most that many keys can exceed. Every key above the threshold is included.
    """
    spark = rows.sparkSession
    rows_per_task = max(1, get_rows_per_task(spark) // fan_out)
    if _has_at_most_rows(rows, rows_per_task):
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    sample = rows.select(*keys).sample(fraction=fraction, seed=0)

    def find_keys_above(threshold: float) -> DataFrame:
        task_counts = sample.groupBy(*keys).agg(
            F.ceil(F.count("*") / threshold).alias("_tasks")
        )
        return task_counts.filter(col("_tasks") > 1)

    hot_keys = find_keys_above(fraction * rows_per_task)
    if (num_hot_keys := hot_keys.count()) > _MOST_HOT_KEYS:
        hot_keys = find_keys_above(sample.count() / _MOST_HOT_KEYS)
    return materialize(hot_keys) if num_hot_keys else None


def with_task_counts(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add the ``_tasks`` column from ``hot_keys``, defaulting to 1 for all other keys."""
    keys = [name for name in hot_keys.columns if name != "_tasks"]
    hot_keys = hot_keys.select(struct(*keys).alias("_hot"), "_tasks")
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col("_hot")[key]) for key in keys)
    )
    joined = rows.join(broadcast(hot_keys), join_condition, "left")
    return joined.drop("_hot").fillna({"_tasks": 1})


def deduplicate_hot_keys(rows: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Deduplicate rows with a hot key, since hashing cannot distribute identical rows.

    Rows with other keys are not shuffled.
    """
    if hot_keys is None:
        return rows
    tagged = with_task_counts(rows, hot_keys)
    is_hot = col("_tasks") > 1
    return (
        tagged.filter(~is_hot)
        .unionByName(tagged.filter(is_hot).distinct())
        .drop("_tasks")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Column | str,
    fan_out: int = 1,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` by ``salt_by``.

    Only the hot-key rows of ``right`` are replicated, once per salt value. If a key's rows may be
    exact duplicates, salt by ``spark_partition_id`` to distribute them by input partition.
    """
    return salted_join_with_hot_keys(
        left, right, keys, how, salt_by, find_hot_keys(left, keys, fan_out)
    )


def salted_join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Column | str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Run a ``salted_join`` with ``hot_keys`` precomputed on some or all of the join keys."""
    if hot_keys is None:
        return left.join(right, list(keys), how)
    num_tasks = col("_tasks")
    salted = with_task_counts(left, hot_keys).withColumn(
        "_salt", pmod(xxhash64(salt_by), num_tasks)
    )
    replicated = with_task_counts(right, hot_keys).withColumn(
        "_salt", explode(sequence(lit(0), num_tasks - 1))
    )
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Column | str,
) -> DataFrame:
    """Join skewed facts to a lookup table with one row per key.

    Uses a broadcast join if the lookup table is small enough, and a salted join otherwise.
    """
    lookup = measured(lookup)
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, salt_by)


def split_by_density(
    rows: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the sparse rows, the dense rows and the task count for shuffling them by ``keys``.

    Aggregating by ``group`` and then repartitioning by ``keys`` shuffles every group twice. This is
    worthwhile for dense rows, which shrink in map-side aggregation; sparse rows are cheaper to
    shuffle directly. Density is measured per hash bucket, each the size of a shuffle partition, so
    a key that would overload a task counts as dense. The counts require an extra scan and affect
    only how work is distributed.
    """
    spark = rows.sparkSession
    bucket = pmod(xxhash64(*keys), _get_shuffle_partitions(spark))
    count_exprs = F.count("*"), approx_count_distinct(xxhash64(*group))
    bucket_stats = rows.groupBy(bucket).agg(*count_exprs).collect()
    dense_buckets = {
        bucket_id
        for bucket_id, count, num_groups in bucket_stats
        if count > _SPARSE_GROUP_SIZE * num_groups
    }
    # If all buckets are dense or all are sparse, a literal lets Spark skip scanning the empty side.
    is_dense = (
        bucket.isin(dense_buckets)
        if 0 < len(dense_buckets) < len(bucket_stats)
        else lit(bool(dense_buckets))
    )

    shuffle_row_count = sum(
        num_groups if bucket_id in dense_buckets else count
        for bucket_id, count, num_groups in bucket_stats
    )
    return (
        rows.filter(~is_dense),
        rows.filter(is_dense),
        estimate_task_count(spark, shuffle_row_count),
    )


def estimate_task_count(spark: SparkSession, count: int) -> int:
    """Estimate the number of tasks needed to shuffle ``count`` sparse rows.

    The count is scaled up so that a task gets no more raw rows than it would get aggregated groups.
    """
    num_tasks = min(_get_shuffle_partitions(spark), count / get_rows_per_task(spark))
    return max(1, ceil(_SPARSE_GROUP_SIZE * num_tasks))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _has_at_most_rows(rows: DataFrame, count: int) -> bool:
    """Return whether the input is a few small Parquet files with at most ``count`` rows in total.

    Reads row counts from the Parquet footers to avoid running a Spark job.
    """
    paths = (
        [unquote(uri) for uri in rows.inputFiles()] if is_broadcastable(rows) else []
    )
    if not 0 < len(paths) <= _MAX_FOOTER_READS or not all(
        path.endswith(".parquet") for path in paths
    ):
        return False
    return (
        sum(Files(rows.sparkSession, path).parquet_rows(path) for path in paths)
        <= count
    )

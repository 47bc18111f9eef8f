"""Check that a hot key with a third of all rows is spread across tasks and results stay exact."""

import statistics

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id, when

from retailtide.operators import ordering, sequences, skew
from tests.comparing import assert_same_rows

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(skew.ROWS_PER_TASK_SETTING, 400)
    return session


@pytest.fixture(scope="module")
def facts(cluster):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return cluster.range(NUM_ROWS).select(
        "id", key.alias("key"), (col("id") * 7919 % 101).alias("value")
    )


def get_largest_task_share(df):
    # Collect all columns so that Spark cannot optimise away the step being measured.
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_find_hot_keys_returns_only_skewed_keys(facts):
    assert [row.key for row in skew.find_hot_keys(facts, ["key"]).collect()] == [0]
    assert skew.find_hot_keys(facts, ["id"]) is None


def test_hot_key_detection_uses_row_count_not_compressed_size(spark, tmp_path):
    spark.range(1_000_000).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert skew.is_broadcastable(duplicates_df)
    assert [
        row.key for row in skew.find_hot_keys(duplicates_df, ["key"]).collect()
    ] == [7]


def test_rows_per_task_increases_to_cap_hot_key_count(cluster, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", 10)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 20)
    hot_keys_df = skew.find_hot_keys(
        cluster.range(NUM_ROWS).select(key.alias("key")), ["key"]
    )
    assert [tuple(row) for row in hot_keys_df.collect()] == [(-1, 4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, facts, how):
    lookup_df = cluster.range(0, 1000, 2).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )
    joined_df = skew.lookup_join(facts, lookup_df, ["key"], how, "id")
    assert_same_rows(joined_df.toArrow(), facts.join(lookup_df, "key", how).toArrow())
    assert get_largest_task_share(joined_df) < 0.15


def test_null_join_keys_are_spread_across_partitions(cluster, facts):
    null_skewed_df = facts.withColumn("key", nullif("key", lit(0)))
    joined_df = skew.lookup_join(
        null_skewed_df, cluster.range(9).toDF("key"), ["key"], "left", "id"
    )
    assert joined_df.count() == NUM_ROWS
    assert get_largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize("hot", [0, None])
def test_split_by_density_isolates_hot_key_and_keeps_most_rows_sparse(facts, hot):
    key = when(col("key") == 0, hot).otherwise(col("id"))
    df = facts.withColumn("key", key)
    sparse_df, dense_df, num_partitions = skew.split_by_density(df, ["key"], ["key"])
    assert_same_rows(sparse_df.union(dense_df).toArrow(), df.toArrow())
    assert sparse_df.count() > NUM_ROWS / 2
    assert get_largest_task_share(sparse_df.repartition(num_partitions, "key")) < 0.15


def test_split_by_density_does_not_scan_input_for_empty_side(facts, capsys):
    _, empty_dense_df, all_sparse_partitions = skew.split_by_density(
        facts, ["id"], ["id"]
    )
    empty_sparse_df, _, all_dense_partitions = skew.split_by_density(
        facts, ["value"], ["value"]
    )
    empty_dense_df.union(empty_sparse_df).explain()
    assert "Range" not in capsys.readouterr().out
    assert (all_sparse_partitions, all_dense_partitions) == (32, 1)


def test_row_numbers_are_exact_in_skewed_group_with_ties(facts):
    ranked_df = ordering.with_row_number(facts, ["key"], ["value", "id"])
    assert get_largest_task_share(ranked_df) < 0.2
    ranked_pdf = ranked_df.toPandas().sort_values(["value", "id"])
    assert (ranked_pdf["position"] == ranked_pdf.groupby("key").cumcount() + 1).all()
    assert (
        ranked_pdf["total"] == ranked_pdf.groupby("key")["id"].transform("size")
    ).all()


@pytest.mark.parametrize("counted", [False, True])
def test_median_is_exact_for_raw_and_preaggregated_rows(facts, counted):
    df, weight = (
        (facts.groupBy("key", "value").count(), col("count"))
        if counted
        else (facts, lit(1))
    )
    medians_df = ordering.exact_median(df, ["key"], "value", weight)
    expected = facts.toPandas().groupby("key")["value"].agg(statistics.median).to_dict()
    assert {row.key: row.median for row in medians_df.collect()} == expected


def test_lag_spreads_skewed_trading_session_across_partitions(facts):
    ts = expr("TIMESTAMP_NTZ '2024-05-01 09:00:00' + id * INTERVAL 0.01 SECOND")
    ticks_df = facts.select(
        col("key").cast("string").alias("ticker"), ts.alias("ts"), "id"
    )
    lagged_df = sequences.with_previous_values(ticks_df, ["id"])
    assert get_largest_task_share(lagged_df) < 0.15
    lagged_pdf = lagged_df.toPandas().sort_values("ts")
    assert lagged_pdf["previous_id"].equals(lagged_pdf.groupby("ticker")["id"].shift())

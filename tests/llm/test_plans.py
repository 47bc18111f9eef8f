"""Physical plan tests: pure Spark SQL operators must not run Python in any step."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from retailtide.llm import queries

PYTHON_OPERATOR_PATTERN = "Python|Arrow|Pandas|ExistingRDD"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [queries.document_shards, queries.url_verdicts, queries.benchmark_contamination],
)
def test_plans_avoid_python_cross_joins_and_single_partitions(
    spark, data_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(get_executed_plan(job(spark, data_dir)))
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|Cartesian|NestedLoop|SinglePartition",
        "".join(plans),
    )


@pytest.mark.parametrize(
    ("job", "steps"), [(queries.bpe_round_trip, 2), (queries.document_token_counts, 1)]
)
def test_tokenization_avoids_shuffles_and_evaluates_each_udf_once(
    spark, data_dir, job, steps
):
    plan = get_executed_plan(job(spark, data_dir))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == steps

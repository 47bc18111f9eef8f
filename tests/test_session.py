import threading

import pytest

from retailtide.session import run_concurrently


def test_steps_run_concurrently_and_inherit_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def get_job_group():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "evening")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "evening",
            "evening",
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_step_failure_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]

"""Tests for running steps concurrently."""

from functools import partial
from threading import Barrier

import pytest

from farestage.concurrency import run_concurrently
from farestage.scratch import scratch_path, scratch_scope


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name: str) -> str:
        sc.setLocalProperty("step", f"{sc.getLocalProperty('step')}/{name}")
        barrier.wait()
        return sc.getLocalProperty("step")

    sc.setLocalProperty("step", "report")
    assert run_concurrently(spark, partial(run_step, "a"), partial(run_step, "b")) == [
        "report/a",
        "report/b",
    ]
    assert sc.getLocalProperty("step") == "report"


def test_steps_inherit_caller_scratch_scope(spark):
    with scratch_scope(spark):
        [path] = run_concurrently(spark, lambda: scratch_path(spark, "rows"))
    assert "/scope-" in path


def test_exception_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]

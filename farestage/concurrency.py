"""Submit independent Spark actions concurrently, so that small jobs can use idle executors."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in order.

    A failure is raised only after all actions have finished. Each action inherits the caller's job
    group, scheduler pool and scratch scope.
    """
    # Reusing one decorator would share local properties, including Spark's execution id.
    wrapped = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in wrapped]
    return [future.result() for future in futures]

"""Submit independent Spark jobs concurrently to make use of idle task slots."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dwellmap.primitives.scratch import materialize


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run each step in its own thread, and return the results in order.

    Threads inherit the caller's job group and scratch scope. If a step fails, its exception is
    raised after all steps have finished.
    """
    # Each thread needs its own wrapper, or they would share one set of job properties.
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]


def materialize_all(
    spark: SparkSession, *plans: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize several independent DataFrames concurrently."""
    return run_concurrently(
        spark, *(partial(_materialize_plan, plan) for plan in plans)
    )


def _materialize_plan(plan: Callable[[], DataFrame]) -> DataFrame:
    return materialize(plan())

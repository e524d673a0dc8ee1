"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``funcs`` in a thread pool and return their results in input order.

    Fitting a model runs a sequence of short jobs with idle time in between, so running several fits at once improves
    executor utilization. Threads inherit the caller's ``scratch_scope`` and job group, so cancelling the group also
    cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]

"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    The Spark jobs inherit the caller's job group and scheduler pool. Exceptions are raised only
    after all calls have finished, so no write is still in progress when the caller sees one.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with ``parallel_map`` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)

"""Submit independent Spark jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 10,
) -> list[Result]:
    """Apply ``function`` to at most ``limit`` items at a time, preserving input order and the Spark job group."""
    pool = ThreadPoolExecutor(max_workers=limit)
    try:
        # Each call needs its own copy of Spark's thread-local properties, hence one wrapper per item.
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)

"""Submit independent Spark jobs concurrently, so that straggler tasks do not idle the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, in the caller's job group, and wait for completion.

    Results are returned in input order. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's local properties, so wrap once per item.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]

"""Run independent job steps concurrently so that small steps do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Submit each step's Spark jobs from a thread pool and return the results in order.

    The threads inherit the caller's job group and scheduler pool. If a step fails, its exception
    is raised after the other steps have finished.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

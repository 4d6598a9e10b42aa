"""Run independent Spark jobs concurrently to improve core utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], width: int = 8
) -> list[T]:
    """Run up to ``width`` steps concurrently in the caller's job group and return their results.

    Waits for all steps to finish, then raises the first exception in submission order, if any.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

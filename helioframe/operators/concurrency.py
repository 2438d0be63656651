"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently to make use of idle cores, and return their results.

    Actions inherit the caller's job group and scheduler pool. If one fails, its exception is raised after all
    actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 10


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool and return the results in input order.

    If an action fails, its exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

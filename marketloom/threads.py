"""Run independent Spark actions concurrently.

Jobs that end in small stages leave most of a cluster idle, so running several at once is faster.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_WORKERS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    Exceptions are raised only after all calls have finished.
    """
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        # Each call gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

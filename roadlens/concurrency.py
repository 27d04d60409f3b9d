"""Submit independent Spark jobs concurrently so straggler tasks do not leave executors idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> Iterator[Result]:
    """Apply ``func`` to each item in a thread pool and yield the results in input order.

    An exception is raised when iteration reaches the failed item, and items that have not started
    are then cancelled. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            pool.shutdown(cancel_futures=True)

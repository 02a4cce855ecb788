"""Run independent Spark jobs concurrently to make use of idle executor slots."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the actions under the caller's job group, wait for all, and raise the first failure."""
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Spark mutates thread-local job properties, so each action needs its own copy.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}

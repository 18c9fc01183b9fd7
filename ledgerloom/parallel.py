"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")


def run_in_parallel(
    spark: SparkSession, names: Collection[str], action: Callable[[str], _Result]
) -> dict[str, _Result]:
    """Run `action(name)` concurrently for each name and return the results keyed by name.

    Actions inherit the caller's job group. All of them finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}

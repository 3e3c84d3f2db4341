"""SparkSession setup for the CLI, and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("bestiary")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(job, *args)`` function that runs a job asynchronously in a thread pool.

    Jobs inherit the caller's job group and tags. Exiting the context waits for all jobs to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so that small tables do not leave the cluster idle.

    If a job fails, its exception is raised after all jobs have finished.
    """
    with job_pool(spark) as submit:
        futures = {item: submit(job, item) for item in items}
    return {item: future.result() for item, future in futures.items()}


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules for pickling by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])

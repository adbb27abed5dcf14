"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 5
MAX_CONCURRENT_ROWS = 10_000_000


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], rows_each: int = 0
) -> list[Any]:
    """Run jobs in a thread pool to fill idle task slots, and return their results in order.

    Concurrency is reduced as `rows_each` (the rows read per job) grows, to limit the disk space
    used by shuffle files.
    """
    max_workers = max(MAX_CONCURRENT_ROWS // max(rows_each, 1), 1)
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]

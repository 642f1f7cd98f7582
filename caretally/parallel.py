"""Helpers for running independent Spark jobs concurrently and sizing work to the cluster."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], Result]
) -> Future[Result]:
    """Submit the job to the pool, propagating the caller's job group and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(job)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in order.

    Exceptions are raised only after all jobs have finished, so none is still writing.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Run the job for each item concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *[partial(job, item) for item in items]))
    )

"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only affect performance. Every job returns the same rows under Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # List up to five years of monthly partitions on the driver, since a listing job would queue behind others.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("dialhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough to hash evenly across the shuffle partitions."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def start(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], Result]
) -> Future[Result]:
    """Submit a Spark action to a thread pool, propagating the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [start(pool, spark, job) for job in jobs]
    return [future.result() for future in futures]

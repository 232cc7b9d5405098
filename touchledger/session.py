"""SparkSession setup and concurrent job helpers. The tuning settings do not affect results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 12

SETTINGS = {
    "spark.app.name": "touchledger",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Incremental jobs reuse the same few hundred generated classes for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting is used."""
    builder = SparkSession.builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def in_parallel(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a `submit(job, *args)` function that runs independent Spark jobs concurrently.

    Jobs start in submission order and inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:

        def submit(job: Callable, *args) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), *args
            )

        yield submit


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with in_parallel(spark) as submit:
        return [future.result() for future in [submit(job) for job in jobs]]

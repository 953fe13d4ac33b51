"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8

# A single micro-batch or crawl batch generates more classes than Spark's default codegen cache
# holds, which would force every subsequent batch to recompile them.
_CODEGEN_CACHE_MAX_ENTRIES = 2000


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName("matchcast")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", _CODEGEN_CACHE_MAX_ENTRIES)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    A single action rarely saturates the cluster in every stage. The threads inherit the
    caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

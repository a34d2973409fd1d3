"""Spark session setup, the library's two tuning settings, and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.tenderloom.broadcastBytes"
ROWS_PER_TASK = "spark.tenderloom.rowsPerTask"

_MAX_CONCURRENT_ACTIONS = 12
# Approximate number of narrow rows (keys and counts only) that fit in the memory of one full row.
_NARROW_ROWS_PER_ROW = 4

# These settings tune Spark for the workload and do not affect results.
_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and multi-table jobs generate the same code repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**_RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("tenderloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def estimate_task_count(spark: SparkSession, narrow_row_count: int) -> int:
    """Estimate the number of tasks needed to group or sort narrow rows (keys and counts) in bounded memory.

    Uses smaller tasks, up to one per core, to avoid leaving cores idle.
    """
    row_limit = rows_per_task(spark)
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        narrow_row_count * _NARROW_ROWS_PER_ROW // row_limit,
    )
    return max(min_tasks, narrow_row_count // (row_limit * _NARROW_ROWS_PER_ROW) + 1)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so that small Spark jobs do not underutilize the cluster.

    Threads inherit the caller's job group, tags and scratch directory. A failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]

"""Materialize intermediate tables in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tenderloom.storage.filesystem import escape_glob, resolve_hadoop_path

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_scratch_folder_name = ContextVar(
    "scratch_folder_name", default=f"tenderloom-{uuid.uuid4().hex}"
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current run's scratch folder."""
    return f"{_get_shared_folder(spark)}/{_scratch_folder_name.get()}/{label}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `frame` in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage and lets multiple jobs reuse the result. Unlike a cache, the table survives executor
    loss, and its readers get column pruning and accurate size statistics.
    """
    return write_table(
        frame, new_scratch_path(frame.sparkSession, "stage"), partition_by
    )


def stage_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `frame` and return it with the named aggregate metrics, which are observed during the write."""
    observation = Observation()
    staged_df = stage(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `frame` as Parquet and return a DataFrame that reads it back. The path must not already exist."""
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the block and delete it on exit, invalidating DataFrames that read from it."""
    name = f"tenderloom-{uuid.uuid4().hex}"
    filesystem, folder = resolve_hadoop_path(
        spark, f"{_get_shared_folder(spark)}/{name}"
    )
    token = _scratch_folder_name.set(name)
    try:
        yield
    finally:
        _scratch_folder_name.reset(token)
        filesystem.delete(folder, True)


def _get_shared_folder(spark: SparkSession) -> str:
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_KEY} to a folder that all executors can reach."
            )
        shared_folder = _get_local_temp_folder()
    return shared_folder.rstrip("/")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tenderloom-")

"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from peakcast.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder that every executor can read and write.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peakcast-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for results that should outlive the application."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files last until the ``scratch_scope`` or the application ends.

    Unlike a cache, the result survives executor loss. It also truncates the lineage and gives the optimizer accurate
    size statistics, so that later joins broadcast it only if it is small.
    """
    spark = df.sparkSession
    folder = _scope.get() or _application_folder(spark, get_shared_folder(spark))
    path = f"{folder.location}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so that long-running jobs do not accumulate scratch files."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@cache
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)

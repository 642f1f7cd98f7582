"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate
size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from caretally.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caretally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder, deleted when the current :func:`scope` (or else the application) exits."""
    path = f"{_shared_root(spark).rstrip('/')}/caretally-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = folders.resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that :func:`new_folder` created inside the block.

    Wrap work that writes out its results, so that long-running jobs do not accumulate scratch data.
    """
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = folders.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to a scratch table and read it back in ``spark`` (default: their session)."""
    spark = spark or rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(folders.literal(path))

"""Intermediate results, written to the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import TemporaryFolder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also holds Spark's checkpoints.

    If none is configured, fall back to a temporary directory in the Spark warehouse that lasts
    until the application exits. On a cluster, the fallback fails if the warehouse is on local disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = TemporaryFolder(spark, warehouse_dir).uri
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, cleaned up on scope or application exit."""
    folder = TemporaryFolder(
        spark, posixpath.join(get_shared_dir(spark), "shelfcast-scratch")
    )
    _scoped_temp_folders.get([]).append(folder)
    return folder.child("data")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate during a long run."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and sort order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back in ``spark`` or the same session.

    This truncates the lineage like ``checkpoint``, and also lets later scans benefit from column
    pruning and row group skipping.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

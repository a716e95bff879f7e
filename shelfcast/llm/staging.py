"""Helpers for staging intermediate results of corpus operators with low disk and memory usage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.lookups import Lookup, join_lookups
from shelfcast.sources.scratch import new_scratch_path, scratch_scope, stage

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each task holds several off-heap copies of an Arrow batch, and text columns make batches large.
BATCH_BYTES = 4_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _low_footprint_conf(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and delete shuffle files when each query finishes.

    Spark otherwise keeps shuffle files until the next garbage collection, so disk usage would
    accumulate across consecutive steps.
    """
    overrides = {
        _SHUFFLE_CLEANUP_SETTING: "true",
        BATCH_BYTES_SETTING: str(batch_bytes),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stage_and_release(df: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stage ``df`` in the shared scratch directory and clean up its shuffle files."""
    with _low_footprint_conf(df.sparkSession, batch_bytes):
        return stage(df)


def run_with_small_batches(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of ``build_df``, configured to use small Arrow batches whenever evaluated.

    The result is bound to a copy of the session, so the caller's configuration is unchanged.
    """
    isolated_session = spark.newSession()
    view_name = f"shelfcast_{uuid.uuid4().hex}"
    with _low_footprint_conf(spark):
        build_df().createGlobalTempView(view_name)
        for key, value in (
            spark.conf.getAll.items() - isolated_session.conf.getAll.items()
        ):
            isolated_session.conf.set(key, value)
    df = isolated_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return df


def stage_result_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and clean up any intermediate data it staged."""
    path = new_scratch_path(spark)
    with _low_footprint_conf(spark), scratch_scope():
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast if small and salting otherwise."""
    with _low_footprint_conf(df.sparkSession):
        return join_lookups(df, Lookup(lookup_df, join_keys, how, nulls_match))

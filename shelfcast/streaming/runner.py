"""Run Structured Streaming queries that resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.scratch import scratch_scope, stage
from shelfcast.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled runs.
    If ``every`` is set to an interval such as ``"5 minutes"``, it runs until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_config: Pace
) -> None:
    """Run a streaming query until it terminates, resuming from ``checkpoint_dir``."""
    trigger = (
        {"availableNow": True}
        if trigger_config.every is None
        else {"processingTime": trigger_config.every}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_incremental_update(
    table: StoredTable,
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_config: Pace,
) -> None:
    """Apply ``transform_batch`` to each micro-batch and update ``table`` using ``write_batch``.

    ``write_batch`` also receives the batch's load name. After a restart, Spark replays the last
    batch under the same name, which lets the table detect loads it has already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(
                stage(transform_batch(batch_df), table.spark), f"batch-{batch_id}"
            )

    run_stream(
        stream.writeStream.foreachBatch(process_batch), checkpoint_dir, trigger_config
    )
    if not table.exists:
        # No files have arrived yet. Create an empty table so readers don't hit a missing one.
        process_batch(table.spark.createDataFrame([], stream.schema), -1)

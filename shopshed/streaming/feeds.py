"""Helpers for reading a log as a stream and processing its micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopshed.sources.inputs import nullify_invalid_values
from shopshed.sources.schemas import SCHEMAS
from shopshed.sources.scratch import materialize, scratch_scope
from shopshed.sources.versions import VersionedPath

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_log_stream(
    spark: SparkSession, name: str, log_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in ``log_dir``, using the declared schema of the log ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nullify_invalid_values(reader.parquet(log_dir))


def replay_log(
    log_df: DataFrame,
    name: str,
    landing_path: VersionedPath,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored log as a stream of several micro-batches to backfill a table.

    The log is split into files only once, so a resumed replay reads the same files.
    """
    spark = log_df.sparkSession
    if not landing_path.latest():
        rows_per_file = max(1, math.ceil(log_df.count() / num_batches))
        landing_path.add(
            log_df.write.option("maxRecordsPerFile", rows_per_file).parquet
        )
    log_dir = landing_path.current()
    files = spark.read.schema(log_df.schema).parquet(log_dir).inputFiles()
    return read_log_stream(
        spark, name, log_dir, max(1, math.ceil(len(files) / num_batches))
    )


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    stream_dir: str,
    interval: str | None = None,
) -> None:
    """Call ``handler`` with each micro-batch of new or updated rows and its batch ID.

    The query triggers every ``interval`` if given; otherwise it stops once all available data is processed.
    It checkpoints under ``stream_dir``. A restart replays the last batch, so ``handler`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch once and move it to the main session, where adaptive query execution is enabled.
        with scratch_scope(spark):
            handler(materialize(batch_df, spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{stream_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Read export tables as streams and run queries with a configurable trigger and batch size."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockyard.sources import files
from stockyard.sources.editions import Editions
from stockyard.sources.scratch import IterationCheckpointer, freeing_scratch
from stockyard.sources.tables import FILE_SCHEMAS

# Defaults for keys the session has not set: RocksDB on local disk, with changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()

# Retain recent versions so that in-flight reads of a superseded version can finish.
_VERSIONS_TO_RETAIN = 3


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream. Neither affects the result.

    ``every`` is a trigger interval, such as '5 minutes'. If set, the job keeps running instead of
    stopping once it has caught up. ``bytes_per_batch`` limits the input size of a micro-batch, and
    therefore how much data a retry reprocesses.
    """

    every: str | None = None
    bytes_per_batch: int = 64 * 2**30


def stream_table(
    spark: SparkSession, export_dir: str | os.PathLike, table_name: str, pace: Pace
) -> DataFrame:
    """Read an export table as a stream with its declared schema."""
    # A file stream source must be a folder or a glob. The braces let it match a single file too.
    pattern = f"{os.fspath(export_dir).rstrip('/')}/{{{table_name}.parquet}}"
    # The default maxFileAge would skip files moved in with a modification time over a week old.
    reader = spark.readStream.schema(FILE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxBytesPerTrigger", pace.bytes_per_batch).parquet(pattern)


def run(spark: SparkSession, writer: DataStreamWriter, output: str, pace: Pace) -> None:
    """Start or resume a query with its checkpoint under ``output``, and await termination."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = _start_query(
        spark,
        writer.option("checkpointLocation", f"{output}/checkpoint").trigger(**trigger),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the state store defaults temporarily applied to the session.

    A query copies the session config on startup, so the defaults can be unset afterwards.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def publish_micro_batches(
    updates_stream: DataFrame,
    store: Editions,
    write_batch: Callable[[DataFrame, str], None],
    pace: Pace,
) -> None:
    """Commit one version per micro-batch, written by ``write_batch(batch_df, version_path)``.

    The last batch may be replayed after a restart. Each version records its batch ID, so a batch
    that is already committed is skipped.
    """
    checkpointer = IterationCheckpointer(store.spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so the stateful operator runs once. Reading back in the job's own session
        # provides size statistics and AQE, which is disabled in a stateful query's session.
        materialized_df = checkpointer.save(batch_df)
        latest_path = store.latest()
        batch_marker = f"_BATCH-{batch_id}"
        if latest_path and files.exists(store.spark, f"{latest_path}/{batch_marker}"):
            return
        with store.publishing() as version_path, freeing_scratch():
            write_batch(materialized_df, version_path)
            files.touch(store.spark, f"{version_path}/{batch_marker}")
        store.retire(keep=_VERSIONS_TO_RETAIN)

    writer = updates_stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run(store.spark, writer, store.root, pace)

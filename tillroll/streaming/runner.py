"""Shared helpers for starting streaming queries and managing their state."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillroll.runtime.session import get_unset_defaults, is_local_mode, session_settings

# Each stream stores its checkpoint in this directory alongside its output to keep the two in sync.
CHECKPOINT_DIR = "_checkpoint"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Late data is always accepted, so state is never evicted. RocksDB keeps it off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start one stream at a time: each copies the session config, which is shared across threads.
_stream_start_lock = threading.Lock()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count: at most one per core locally, at least that on a cluster.

    Each partition is its own database. The count is fixed at first start, but a cluster can grow.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores)
        if is_local_mode(spark)
        else max(shuffle_partitions, cores)
    )


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_path``.

    ``every`` is the trigger interval (such as ``"1 minute"``). If omitted, the query processes all
    available data and stops. Spark may replay a batch to ``write_batch`` after a failure. State
    store defaults apply to any settings not configured on the session.
    """
    spark = df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _stream_start_lock:
        settings = {
            **get_unset_defaults(spark, _STATE_STORE_DEFAULTS),
            _SHUFFLE_PARTITIONS_KEY: str(_get_state_partition_count(spark)),
        }
        with session_settings(spark, settings):
            return writer.start(checkpointLocation=checkpoint_path)


def aggregate_with_new_flag(
    df: DataFrame, key: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate a stream for update mode, flagging each group ``is_new`` in its first batch.

    All rows in a batch share one timestamp, even on replay. Unlike ``dropDuplicates``, aggregation
    combines duplicates before the shuffle, so a hot key does not overload a single task.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*key).agg(is_new.alias("is_new"), *measures)


def format_batch_name(batch_id: int) -> str:
    """Return the batch name that tables use as an idempotency key."""
    return f"batch-{batch_id}"

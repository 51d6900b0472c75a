"""Driving a streaming query over what its source holds now."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (deduplication keys, aggregates) in RocksDB on executor disk.

    Large keyed state, such as one entry per listing version, then does not
    live on the JVM heap.  Call it before a query first starts: the provider
    is recorded in the query's checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_to_end(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait until it has caught up.

    ``availableNow`` processes every file present at start, in as many
    micro-batches as the source's rate limits ask for, then stops; progress
    is kept in the writer's checkpoint, so the next run resumes after it.
    """
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

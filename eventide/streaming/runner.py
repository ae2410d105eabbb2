"""Running a micro-batch handler as a checkpointed Structured Streaming query."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which needn't fit in memory; a query keeps its setting."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    *,
    until_caught_up: bool = True,
    every: str = "10 seconds",
    name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch, checkpointing under ``folder``.

    With ``until_caught_up`` the query processes what is available and stops
    (a restart resumes from the checkpoint); otherwise it runs every ``every`` until the returned query is stopped.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=every)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def copy_stream(
    stream: DataFrame, path: str, folder: str, *, until_caught_up: bool = True, every: str = "10 seconds", mode: str = "append"
) -> StreamingQuery:
    """Write a stream to a Parquet folder with exactly-once file commits and a checkpoint under ``folder``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=every)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query

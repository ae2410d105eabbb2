"""Writers to external stores, batched per partition on the executors.

Connection settings are job arguments: each writer takes a zero-argument
factory that opens a client inside the task (clients do not travel from the
driver).  Rows are reduced to one per key before writing, so the store ends
with the last value per key regardless of task order or retries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: str) -> DataFrame:
    """One row per key holding ``values`` of its row with the highest ``order`` (a map-side reducible aggregate)."""
    return df.groupBy(*keys).agg(*[F.max_by(v, order).alias(v) for v in values])


def write_apart(rows: DataFrame, by: str, folder: str) -> DataFrame:
    """Write rows to one subfolder of the new ``folder`` per value of ``by``, and return what it then holds."""
    rows.write.partitionBy(by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)


def _batches(rows: Iterable, size: int):
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def merge_statement(table: str, keys: Sequence[str], cols: Sequence[str], dialect: str = "ansi") -> str:
    """Parameterised single-row upsert: ANSI MERGE, or MySQL's INSERT ... ON DUPLICATE KEY UPDATE."""
    all_cols = [*keys, *cols]
    marks = ", ".join(["?"] * len(all_cols)) if dialect == "ansi" else ", ".join(["%s"] * len(all_cols))
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in cols)
        return f"INSERT INTO {table} ({', '.join(all_cols)}) VALUES ({marks}) ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols)
    return (
        f"MERGE INTO {table} t USING (VALUES ({marks})) AS s ({', '.join(all_cols)}) ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(all_cols)}) VALUES ({', '.join('s.' + c for c in all_cols)})"
    )


def upsert_rows(
    df: DataFrame,
    connect: Callable[[], Any],
    table: str,
    keys: Sequence[str],
    cols: Sequence[str],
    *,
    dialect: str = "ansi",
    batch_size: int = 500,
) -> None:
    """Upsert rows (already one per key) into a relational table with a DB-API connection per partition.

    Each batch is one ``executemany`` and one commit; re-running writes the same
    final rows, so a retried task is harmless.
    """
    sql = merge_statement(table, keys, cols, dialect)
    names = [*keys, *cols]

    def write(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for batch in _batches(rows, batch_size):
                cur.executemany(sql, [tuple(r[c] for c in names) for r in batch])
                conn.commit()
        finally:
            conn.close()

    df.select(*names).foreachPartition(write)


def upsert_batch(
    df: DataFrame,
    batch_id: int,
    connect: Callable[[], Any],
    table: str,
    keys: Sequence[str],
    cols: Sequence[str],
    *,
    dialect: str = "ansi",
    writers: int = 8,
    progress: str = "applied_batches",
) -> None:
    """Upsert a stream's micro-batch so that a batch delivered again writes nothing.

    Each key belongs to one of ``writers`` tasks. A task writes its rows and the batch's number (table
    ``progress``: writer text, batch_id bigint) in one transaction, and skips a batch that its writer has already applied.
    ``writers`` must stay the same for a stream.
    """
    names, mark = [*keys, *cols], "?" if dialect == "ansi" else "%s"
    sql, noted = merge_statement(table, keys, cols, dialect), merge_statement(progress, ["writer"], ["batch_id"], dialect)

    def write(rows):
        first = next(rows, None)
        if first is None:
            return
        writer, conn = f"{table}/{first['__writer']}", connect()
        try:
            cur = conn.cursor()
            cur.execute(f"SELECT batch_id FROM {progress} WHERE writer = {mark}", (writer,))
            applied = cur.fetchone()
            if applied is None or applied[0] < batch_id:
                for batch in _batches(chain([first], rows), 500):
                    cur.executemany(sql, [tuple(r[c] for c in names) for r in batch])
                cur.executemany(noted, [(writer, batch_id)])
                conn.commit()
        finally:
            conn.close()

    number = F.pmod(F.xxhash64(*keys), F.lit(writers))
    df.select(*names, number.alias("__writer")).repartitionById(writers, F.col("__writer").cast("int")).foreachPartition(write)


def write_hash(
    df: DataFrame, name: str, field: str, value: str, client: Callable[[], Any], *, batch_size: int = 1000
) -> None:
    """Set ``field -> value`` in the key-value hash ``name``, one pipelined round trip per batch."""

    def write(rows):
        conn = client()
        for batch in _batches(rows, batch_size):
            pipe = conn.pipeline(transaction=False)
            for r in batch:
                pipe.hset(name, r[field], r[value])
            pipe.execute()

    df.select(field, value).foreachPartition(write)


def index_documents(
    df: DataFrame, index: str, id_col: str, body_col: str, client: Callable[[], Any], *, batch_size: int = 1000
) -> None:
    """Index one document per row with a deterministic id, one bulk request per batch.

    A retried batch overwrites the same ids instead of adding documents.
    """

    def write(rows):
        conn = client()
        for batch in _batches(rows, batch_size):
            actions = []
            for r in batch:
                actions.append({"index": {"_index": index, "_id": r[id_col]}})
                actions.append(json.loads(r[body_col]))
            conn.bulk(operations=actions)

    df.select(id_col, body_col).foreachPartition(write)


def document_body(cols: Sequence[str]) -> Column:
    """JSON body of a row's columns; timestamps carry their offset so they read back exactly."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def publish_lines(df: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Send each row's ``value_col`` as one keyless message to a Kafka topic (a distributed write).

    Needs Spark's Kafka connector on the classpath.
    """
    (
        df.select(F.col(value_col).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def topic_line_number(timestamp: Column, partition: Column, offset: Column) -> Column:
    """A number that puts messages of all partitions in the order of their timestamps.

    Within a millisecond, up to 4,096 messages of each of 1,024 partitions stay apart.
    """
    within = F.pmod(offset, F.lit(1 << 12)) * F.lit(1 << 10) + F.pmod(partition.cast("bigint"), F.lit(1 << 10))
    return F.unix_millis(timestamp) * F.lit(1 << 22) + within


def read_topic_lines(spark, servers: str, topic: str, starting: str = "earliest", streaming: bool = True) -> DataFrame:
    """Messages of a Kafka topic as text lines (line_no in order of their timestamps), earliest first by default."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        topic_line_number(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("line_no"),
        F.col("value").cast("string").alias("value"),
    )

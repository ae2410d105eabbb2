"""Boards: stored tables that stay current while files and events keep arriving.

Every ``start_*`` function runs until the returned query is stopped, or with ``until_caught_up`` to the
end of what is available; started again with the same ``folder`` it goes on where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import bucket_index
from eventide.plans.behavior import BEHAVIOR_PARSED_CTE
from eventide.plans.sensors import GATED_READINGS_SQL, SMOKE_TEMP_ALERT_SQL
from eventide.session import job_folder
from eventide.sources.parsers import parse_behavior
from eventide.sources.sinks import upsert_batch
from eventide.sources.tables import stream_lines, stream_table
from eventide.streaming.boards import HourlyTraffic, SensorStatus, StoredParts
from eventide.streaming.runner import run_batches, state_on_disk


def start_traffic_board(
    spark: SparkSession, lines_dir: str, folder: str, *, max_files_per_trigger: int | None = None, until_caught_up: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Keep hourly page views and unique visitors current from behaviour lines in plain text files.

    Late lines still count in their hour, so the visitors of every hour stay in the query's state.
    """
    parsed = parse_behavior(stream_lines(spark, lines_dir, max_files_per_trigger), columns=["user_id", "behavior", "ts"])
    views = parsed.where(F.col("is_valid") & (F.col("behavior") == "pv")).select(bucket_index(F.col("ts"), "1 hour").alias("hour"), "user_id")
    first_visits = views.dropDuplicates(["hour", "user_id"])
    both = views.select("hour", F.lit(1).alias("pv"), F.lit(0).alias("uv")).union(first_visits.select("hour", F.lit(0), F.lit(1)))
    with state_on_disk(spark):
        return run_batches(both, HourlyTraffic(spark, folder), folder, until_caught_up=until_caught_up, every=every)


def traffic_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board as it stands: window_start, window_end, pv, uv, is_open."""
    start = F.col("hour") * 3600
    return HourlyTraffic(spark, folder).board.read().select(
        F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + 3600).alias("window_end"), "pv", "uv", "is_open"
    )


ORDER_TIMES = ["created_ts", "paid_ts", "cancelled_ts"]
ORDER_FIELDS = "order_id string, created_ts timestamp, paid_ts timestamp, cancelled_ts timestamp, receipt_ts timestamp, channel string"


def _order_board(spark: SparkSession, folder: str) -> StoredParts:
    return StoredParts(spark, os.path.join(folder, "board"), ORDER_FIELDS, "first_seen bigint")


def start_order_board(
    spark: SparkSession, data_dir: str, folder: str, *, connect: Callable[[], Any] | None = None, table: str = "order_board",
    dialect: str = "ansi", max_files_per_trigger: int | None = None, until_caught_up: bool = False, every: str = "10 seconds",
) -> StreamingQuery:
    """Keep every order's first creation, payment, cancellation and receipt current from two streams.

    Rows lie by the hour in which their order was first seen, which never changes, so that a batch
    rewrites little but recent hours. With ``connect`` (a DB-API factory) the changed rows also go to a relational
    ``table``, each batch once.
    """
    events = stream_table(spark, data_dir, "order_events", max_files_per_trigger=max_files_per_trigger)
    receipts = stream_table(spark, data_dir, "pay_receipts", max_files_per_trigger=max_files_per_trigger)
    rows = events.select("order_id", "event_type", "ts", F.lit(None).cast("struct<ts: timestamp, seq: bigint, channel: string>").alias("receipt"))
    rows = rows.union(receipts.select("order_id", F.lit(None).cast("string"), "ts", F.struct("ts", "seq", "channel")))
    first = [F.min(F.when(F.col("event_type") == kind, F.col("ts"))).alias(name) for name, kind in zip(ORDER_TIMES, ("create", "pay", "cancel"))]
    rows = rows.withColumn("now", F.unix_seconds(F.current_timestamp()))
    state = rows.groupBy("order_id").agg(*first, F.min("receipt").alias("receipt"), F.min("now").alias("seen"))
    changed = state.select("order_id", *ORDER_TIMES, "receipt.ts", "receipt.channel", F.expr("seen div 3600")).toDF(
        "order_id", *ORDER_TIMES, "receipt_ts", "channel", "first_seen"
    )
    board = _order_board(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        board.upsert(batch, ["order_id"])
        if connect is not None:
            upsert_batch(batch, batch_id, connect, table, ["order_id"], [*ORDER_TIMES, "receipt_ts", "channel"], dialect=dialect)

    with state_on_disk(spark):
        return run_batches(changed, handle, folder, until_caught_up=until_caught_up, every=every, mode="update")


def live_order_board(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, max_files_per_trigger: int | None = None,
    connect: Callable[[], Any] | None = None,
) -> DataFrame:
    """The order board once both streams are read."""
    folder = folder or job_folder(spark, "order-board")
    start_order_board(spark, data_dir, folder, connect=connect, max_files_per_trigger=max_files_per_trigger, until_caught_up=True)
    return _order_board(spark, folder).read().drop("first_seen")


def start_sensor_board(
    spark: SparkSession, data_dir: str, folder: str, *, max_files_per_trigger: int | None = None, until_caught_up: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Keep a status row per sensor current while readings, smoke levels and switches arrive as three streams."""
    source = lambda name: stream_table(spark, data_dir, name, max_files_per_trigger=max_files_per_trigger)
    rows = source("sensor_readings").withColumn("kind", F.lit("reading"))
    rows = rows.unionByName(source("smoke_levels").withColumn("kind", F.lit("smoke")), allowMissingColumns=True)
    rows = rows.unionByName(source("sensor_switches").withColumn("kind", F.lit("switch")), allowMissingColumns=True)
    return run_batches(rows, SensorStatus(spark, folder), folder, until_caught_up=until_caught_up, every=every)


def sensor_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board as it stands: readings, the last one, smoke alerts and readings passed by the gate, per sensor."""
    board = SensorStatus(spark, folder).board.read()
    return board.select("sensor_id", "readings", F.col("last.ts").alias("last_ts"), F.col("last.temp").alias("last_temp"), "alerts", "forwarded")


def live_sensor_board(spark: SparkSession, data_dir: str, *, folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sensor board once all three streams are read."""
    folder = folder or job_folder(spark, "sensor-board")
    start_sensor_board(spark, data_dir, folder, max_files_per_trigger=max_files_per_trigger, until_caught_up=True)
    return sensor_board(spark, folder)


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

TRAFFIC_BOARD_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """,
hours AS (SELECT secs // 3600 * 3600 AS h, count(*) AS pv, count(DISTINCT user_id) AS uv FROM page_views GROUP BY ALL)
SELECT to_timestamp(h) AS window_start, to_timestamp(h + 3600) AS window_end, pv, uv, h = max(h) OVER () AS is_open FROM hours
"""
)

LIVE_ORDER_BOARD_SQL = """
WITH receipts AS (SELECT order_id, min({'ts': ts, 'seq': seq, 'channel': channel}) AS r FROM pay_receipts GROUP BY ALL),
events AS (
  SELECT order_id, min(ts) FILTER (event_type = 'create') AS created_ts, min(ts) FILTER (event_type = 'pay') AS paid_ts,
         min(ts) FILTER (event_type = 'cancel') AS cancelled_ts
  FROM order_events GROUP BY ALL)
SELECT coalesce(e.order_id, r.order_id) AS order_id, created_ts, paid_ts, cancelled_ts, r.r.ts AS receipt_ts, r.r.channel AS channel
FROM events e FULL JOIN receipts r ON e.order_id = r.order_id
"""

LIVE_SENSOR_BOARD_SQL = f"""
WITH alerts AS (SELECT sensor_id, count(*) AS n FROM ({SMOKE_TEMP_ALERT_SQL}) GROUP BY ALL),
forwarded AS (SELECT sensor_id, count(*) AS n FROM ({GATED_READINGS_SQL}) GROUP BY ALL)
SELECT r.sensor_id, count(*) AS readings, max(ts) AS last_ts, arg_max(struct_pack(t := temp), struct_pack(ts, seq)).t AS last_temp,
       coalesce(any_value(a.n), 0) AS alerts, coalesce(any_value(f.n), 0) AS forwarded
FROM sensor_readings r LEFT JOIN alerts a ON r.sensor_id = a.sensor_id LEFT JOIN forwarded f ON r.sensor_id = f.sensor_id
GROUP BY r.sensor_id
"""

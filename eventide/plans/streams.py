"""Streaming jobs.  Each runs a checkpointed Structured Streaming query over its input and returns its final output.

By default the input is the table's Parquet file(s) under ``data_dir`` consumed
as a file stream (``glob`` selects file names, ``max_files_per_trigger`` sizes
micro-batches); behaviour lines may instead come from a Kafka topic
(``servers``, ``topic``), earliest offset first.  The query processes what is
available and stops; run it again with the same ``folder`` to resume from its
checkpoint.  ``folder`` defaults to a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import micros
from eventide.operators.ranking import top_n
from eventide.plans.access import ACCESS_PARSED_CTE
from eventide.plans.behavior import BEHAVIOR_PARSED_CTE
from eventide.plans.keyed import KEYED_PARSED_CTE, timers
from eventide.plans.sensors import proctime_window_counts
from eventide.session import job_folder
from eventide.sources.parsers import accepted, parse_access_log, parse_behavior, parse_keyed_times
from eventide.sources.sinks import read_topic_lines
from eventide.sources.tables import SCHEMAS, stream_table
from eventide.streaming.corrections import COUNT_SCHEMA, KINDS, CorrectedCounts
from eventide.streaming.keyed import ALERT_SCHEMA, LoginFailures, OrderTimeouts, RisingTemperature
from eventide.streaming.ledger import BatchLedger
from eventide.streaming.matching import Matching
from eventide.streaming.runner import copy_stream, run_batches
from eventide.streaming.windowed import WindowedCounts

HOT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("rnk", T.IntegerType()),
    ]
)


def _folder(spark: SparkSession, folder: str | None, name: str) -> str:
    return folder or job_folder(spark, name)


def _source(spark, data_dir, name, glob, max_files_per_trigger):
    return stream_table(spark, data_dir, name, glob, max_files_per_trigger)


def _ranked(key: str, n: int = 3):
    def finalize(counts: DataFrame) -> DataFrame:
        ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col(key).asc()], n)
        return ranked.select("window_start", "window_end", key, "cnt", F.col("rnk").cast("int"))

    return finalize


def _windowed_job(spark, lines, folder, prepare, key_fields, size, slide, finalize, out_schema, order, delay=0):
    ledger = BatchLedger(spark, folder)
    handler = WindowedCounts(ledger, prepare, key_fields, size, slide, finalize, order=order, delay=delay)
    run_batches(lines, handler, folder)
    handler.flush()
    return ledger.read("output", out_schema).drop("batch_id")


def _behavior_lines(spark, data_dir, servers, topic, glob, max_files_per_trigger):
    if servers:
        return read_topic_lines(spark, servers, topic or "behavior", starting="earliest")
    return _source(spark, data_dir, "behavior_lines", glob, max_files_per_trigger)


def _page_views(batch: DataFrame) -> DataFrame:
    parsed = parse_behavior(batch, columns=["line_no", "item_id", "behavior", "ts"])
    pv = parsed.where(F.col("is_valid") & (F.col("behavior") == F.lit("pv")))
    return pv.select("line_no", "item_id", "ts", F.lit(True).alias("advances"), F.lit(True).alias("counted"))


def hot_items_stream(
    spark: SparkSession, data_dir: str, *, servers: str | None = None, topic: str | None = None, folder: str | None = None,
    glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Top 3 items per sliding hour from a stream of behaviour lines, each window emitted once when it closes."""
    folder = _folder(spark, folder, "hot_items_stream")
    lines = _behavior_lines(spark, data_dir, servers, topic, glob, max_files_per_trigger)
    return _windowed_job(
        spark, lines, folder, _page_views, [T.StructField("item_id", T.StringType())], "1 hour", "5 minutes",
        _ranked("item_id"), HOT_SCHEMA, "line_no",
    )


PV_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()), T.StructField("pv", T.LongType())]
)


def page_views_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly page views from a stream of behaviour lines; lines later than their window are dropped."""
    folder = _folder(spark, folder, "page_views_stream")
    lines = _behavior_lines(spark, data_dir, None, None, glob, max_files_per_trigger)
    return _windowed_job(
        spark, lines, folder, _page_views, [], "1 hour", "1 hour",
        lambda c: c.select("window_start", "window_end", F.col("cnt").alias("pv")), PV_SCHEMA, "line_no",
    )


URL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("rnk", T.IntegerType()),
    ]
)


def _requests(batch: DataFrame) -> DataFrame:
    ok = parse_access_log(batch, columns=["line_no", "url", "ts"]).where(F.col("is_valid"))
    return ok.select("line_no", "url", "ts", F.lit(True).alias("advances"), F.lit(True).alias("counted"))


def hot_urls_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Top 3 URLs per sliding minute from a log stream tolerating one second of disorder."""
    folder = _folder(spark, folder, "hot_urls_stream")
    lines = _source(spark, data_dir, "access_log_lines", glob, max_files_per_trigger)
    return _windowed_job(
        spark, lines, folder, _requests, [T.StructField("url", T.StringType())], "1 minute", "5 seconds",
        _ranked("url"), URL_SCHEMA, "line_no", delay="1 second",
    )


CHANNEL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def _marketing(batch: DataFrame) -> DataFrame:
    kept = F.col("behavior") != F.lit("UNINSTALL")
    return batch.select("seq", "channel", "behavior", "ts", kept.alias("advances"), kept.alias("counted"))


def marketing_by_channel_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Channel and behaviour counts over sliding 5 s windows from a marketing event stream."""
    folder = _folder(spark, folder, "marketing_by_channel_stream")
    events = _source(spark, data_dir, "app_marketing", glob, max_files_per_trigger)
    keys = [T.StructField("channel", T.StringType()), T.StructField("behavior", T.StringType())]
    return _windowed_job(
        spark, events, folder, _marketing, keys, "5 seconds", "1 second",
        lambda c: c.select("window_start", "window_end", "channel", "behavior", "cnt"), CHANNEL_SCHEMA, "seq",
    )


MATCH_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("ip1", T.StringType()),
        T.StructField("ip2", T.StringType()),
        T.StructField("ip3", T.StringType()),
    ]
)


def login_fail_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consecutive-failure detection on a login stream; events behind event time are dropped."""
    folder = _folder(spark, folder, "login_fail_stream")
    ledger = BatchLedger(spark, folder)
    run_batches(_source(spark, data_dir, "login_events", glob, max_files_per_trigger), LoginFailures(ledger), folder)
    return ledger.read("output", MATCH_SCHEMA).drop("batch_id")


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("create_seq", T.LongType()),
        T.StructField("create_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
)


def order_timeout_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order paid-or-timeout outcomes on an order stream; timeouts go to their own output."""
    folder = _folder(spark, folder, "order_timeout_stream")
    ledger = BatchLedger(spark, folder)
    handler = OrderTimeouts(ledger)
    run_batches(_source(spark, data_dir, "order_events", glob, max_files_per_trigger), handler, folder)
    handler.flush()
    paid = ledger.read("paid", OUTCOME_SCHEMA).drop("batch_id")
    return paid.unionByName(ledger.read("timeouts", OUTCOME_SCHEMA).drop("batch_id"))


def rising_temp_alert_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rising-temperature alerts on the reading stream, readings behind event time dropped."""
    folder = _folder(spark, folder, "rising_temp_alert_stream")
    ledger = BatchLedger(spark, folder)
    handler = RisingTemperature(ledger)
    run_batches(_source(spark, data_dir, "sensor_readings", glob, max_files_per_trigger), handler, folder)
    handler.flush()
    out = ledger.read("output", ALERT_SCHEMA).drop("batch_id")
    return out.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"), "armed_seq")


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("pay_seq", T.LongType()),
        T.StructField("pay_ts", T.TimestampType()),
        T.StructField("receipt_seq", T.LongType()),
        T.StructField("receipt_ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)


def payment_reconciliation_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, tolerance: str = "5 seconds", wait: str = "2 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Payments and receipts matched one-to-one as they come; every one of them is in exactly one row."""
    folder = _folder(spark, folder, "payment_reconciliation_stream")
    pays = _source(spark, data_dir, "order_events", None, max_files_per_trigger).where(F.col("event_type") == F.lit("pay"))
    receipts = _source(spark, data_dir, "pay_receipts", None, max_files_per_trigger)
    both = pays.select(F.col("order_id").alias("k"), "seq", "ts", F.lit(0).alias("side"), F.lit(None).cast("string").alias("channel"))
    both = both.unionByName(receipts.select(F.col("order_id").alias("k"), "seq", "ts", F.lit(1).alias("side"), "channel"))
    ledger = BatchLedger(spark, folder)
    handler = Matching(ledger, "order_id", tolerance, wait)
    run_batches(both, handler, folder)
    handler.flush()
    return ledger.read("output", PAIR_SCHEMA).drop("batch_id")


def late_corrections_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None, size: str = "5 seconds", delay: str = "5 seconds", lateness: str = "5 seconds",
) -> DataFrame:
    """Lines per key and window that came on time, late enough to correct the window's count, or too late.

    The counts as published and corrected are in ``published`` under the job's folder, lines too late in ``dropped``.
    """
    folder = _folder(spark, folder, "late_corrections_stream")
    ledger = BatchLedger(spark, folder)
    handler = CorrectedCounts(ledger, size, delay, lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(accepted(parse_keyed_times(batch, columns=["line_no", "key", "ts"])), batch_id)

    run_batches(_source(spark, data_dir, "keyed_time_lines", glob, max_files_per_trigger), handle, folder)
    handler.flush()
    counts = ledger.read("counts", COUNT_SCHEMA).groupBy("key", "start_us").agg(*[F.sum(k).alias(k) for k in KINDS])
    window_end = F.timestamp_micros(F.col("start_us") + F.lit(micros(size))).alias("window_end")
    return counts.select("key", F.timestamp_micros("start_us").alias("window_start"), window_end, *KINDS)


TIMER_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("fire_ts", T.TimestampType())])


def wallclock_timers_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None, after: str = "10 seconds",
) -> DataFrame:
    """Processing-time timers: each key fires ``after`` past the wall-clock time its lines were handled.

    Every micro-batch is handled at one instant; a key's timers within a batch merge.
    """
    folder = _folder(spark, folder, "wallclock_timers_stream")
    ledger = BatchLedger(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = accepted(parse_keyed_times(batch, columns=["key", "ts"])).withColumn("arrival_ts", F.current_timestamp())
        ledger.write(timers(events, ["key"], "arrival_ts", after), "output", batch_id)

    run_batches(_source(spark, data_dir, "keyed_time_lines", glob, max_files_per_trigger), handle, folder)
    return ledger.read("output", TIMER_SCHEMA).drop("batch_id")


PROCTIME_SCHEMA = T.StructType(
    [
        T.StructField("window_kind", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def proctime_counts_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Readings per sensor over tumbling and hopping windows of the time at which their micro-batch was handled."""
    folder = _folder(spark, folder, "proctime_counts_stream")
    ledger = BatchLedger(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.write(proctime_window_counts(batch, ["sensor_id"]), "output", batch_id)

    run_batches(_source(spark, data_dir, "sensor_readings", glob, max_files_per_trigger), handle, folder)
    counts = ledger.read("output", PROCTIME_SCHEMA)
    return counts.groupBy("window_kind", "sensor_id", "window_start", "window_end").agg(F.sum("cnt").alias("cnt"))


def append_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuous query selecting each reading's sensor id, written insert-only."""
    folder = _folder(spark, folder, "append_stream")
    out = os.path.join(folder, "output")
    ids = _source(spark, data_dir, "sensor_readings", glob, max_files_per_trigger).select("seq", "sensor_id")
    copy_stream(ids, out, folder, mode="append")
    return spark.read.schema(ids.schema).parquet(out)


def start_ingest(
    spark: SparkSession, data_dir: str, folder: str, *, glob: str | None = None, max_files_per_trigger: int | None = None,
    until_caught_up: bool = False, every: str = "10 seconds",
) -> StreamingQuery:
    """Copy the reading stream into the Parquet table ``table`` under ``folder``, with a checkpoint every ``every``.

    The copy runs until the returned query is stopped, or with ``until_caught_up`` to the end of what is
    available. A restart with the same ``folder`` neither loses nor repeats rows.
    """
    readings = _source(spark, data_dir, "sensor_readings", glob, max_files_per_trigger)
    return copy_stream(readings, os.path.join(folder, "table"), folder, until_caught_up=until_caught_up, every=every)


def checkpointed_ingest(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The reading stream's copy as a table, once everything available is in it."""
    folder = _folder(spark, folder, "checkpointed_ingest")
    start_ingest(spark, data_dir, folder, glob=glob, max_files_per_trigger=max_files_per_trigger, until_caught_up=True)
    return spark.read.schema(SCHEMAS["sensor_readings"]).parquet(os.path.join(folder, "table"))


# --- Reference statements (DuckDB) used by the tests -------------------------------------------


HOT_ITEMS_STREAM_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """,
marked AS (SELECT *, max(secs) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM page_views),
counts AS (
  SELECT (secs // 300 - i) * 300 AS ws, item_id, count(*) AS cnt
  FROM marked, range(0, 12) r(i) WHERE m IS NULL OR (secs // 300 - i) * 300 + 3600 > m GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
"""
)

PAGE_VIEWS_STREAM_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """,
marked AS (SELECT *, max(secs) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM page_views)
SELECT to_timestamp(secs // 3600 * 3600) AS window_start, to_timestamp(secs // 3600 * 3600 + 3600) AS window_end, count(*) AS pv
FROM marked WHERE m IS NULL OR secs // 3600 * 3600 + 3600 > m GROUP BY ALL
"""
)

HOT_URLS_STREAM_SQL = (
    "WITH " + ACCESS_PARSED_CTE + """,
marked AS (
  SELECT *, epoch_ms(ts) // 1000 AS secs,
         max(epoch_ms(ts)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_ms
  FROM access_ok),
counts AS (
  SELECT (secs // 5 - i) * 5 AS ws, url, count(*) AS cnt
  FROM marked, range(0, 12) r(i) WHERE m_ms IS NULL OR ((secs // 5 - i) * 5 + 60) * 1000 > m_ms - 1000 GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, url, cnt,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
"""
)

MARKETING_BY_CHANNEL_STREAM_SQL = """
WITH kept AS (SELECT * FROM app_marketing WHERE behavior <> 'UNINSTALL'),
marked AS (SELECT *, epoch_ms(ts) // 1000 AS secs,
                  max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_ms FROM kept)
SELECT to_timestamp(secs - i) AS window_start, to_timestamp(secs - i + 5) AS window_end, channel, behavior, count(*) AS cnt
FROM marked, range(0, 5) r(i) WHERE m_ms IS NULL OR (secs - i + 5) * 1000 > m_ms GROUP BY ALL
"""

LOGIN_FAIL_STREAM_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM login_events),
kept AS (SELECT seq, user_id, ip, event_type, ts FROM m WHERE mx IS NULL OR ts >= mx),
l AS (
  SELECT *, lead(event_type, 1) OVER w AS t1, lead(event_type, 2) OVER w AS t2,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3, lead(ts, 2) OVER w AS ts2
  FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts AS first_ts, ts2 AS last_ts, ip AS ip1, ip2, ip3 FROM l
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts2 - ts < INTERVAL 5 SECOND
"""

ORDER_TIMEOUT_STREAM_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM order_events),
kept AS (SELECT seq, order_id, event_type, ts FROM m WHERE mx IS NULL OR ts >= mx),
l AS (SELECT *, lead(event_type) OVER w AS nt, lead(ts) OVER w AS nts FROM kept WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN nts IS NOT NULL AND nts - ts < INTERVAL 5 SECOND THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nts IS NOT NULL AND nts - ts < INTERVAL 5 SECOND THEN nts ELSE ts + INTERVAL 5 SECOND END AS event_ts
FROM l
WHERE event_type = 'create' AND NOT (nts IS NOT NULL AND nts - ts < INTERVAL 5 SECOND AND nt <> 'pay')
"""

APPEND_STREAM_SQL = "SELECT seq, sensor_id FROM sensor_readings"
CHECKPOINTED_INGEST_SQL = "SELECT seq, sensor_id, ts, temp FROM sensor_readings"

LATE_CORRECTIONS_STREAM_SQL = (
    "WITH " + KEYED_PARSED_CTE + """,
lines AS (
  SELECT key, epoch_ms(ts) // 5000 * 5000 AS start_ms, epoch_ms(max_before) - 5001 AS watermark_ms FROM keyed_wm),
ages AS (SELECT key, start_ms, coalesce(watermark_ms - (start_ms + 4999), -1) AS past_end_ms FROM lines)
SELECT key, make_timestamptz(start_ms * 1000) AS window_start, make_timestamptz((start_ms + 5000) * 1000) AS window_end,
       count(*) FILTER (past_end_ms < 0) AS on_time, count(*) FILTER (past_end_ms BETWEEN 0 AND 4999) AS late,
       count(*) FILTER (past_end_ms >= 5000) AS dropped
FROM ages GROUP BY ALL
"""
)

"""Order jobs: payment-or-timeout classification, timer-based status, payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import followed_within
from eventide.operators.stateful import order_status, reconcile
from eventide.sources.tables import read_table

PAY_WITHIN = "5 seconds"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def classify_orders(events: DataFrame, within: str = PAY_WITHIN) -> DataFrame:
    """Each create: 'paid' when a pay directly follows under ``within``, else 'timeout' (or discarded)."""
    out = followed_within(
        events, ["order_id"], F.col("event_type") == F.lit("create"), F.col("event_type") == F.lit("pay"), within, ["event_type"]
    )
    return out.select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "status", "event_ts")


def order_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order creations classified as paid or timed out."""
    return classify_orders(orders(spark, data_dir))


def order_status_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid as soon as any follow-up event arrives; unpaid five seconds after an unanswered creation."""
    return order_status(orders(spark, data_dir), "order_id", "create", PAY_WITHIN)


def payment_reconciliation(spark: SparkSession, data_dir: str, tolerance: str = "5 seconds") -> DataFrame:
    """Pay events matched one-to-one with provider receipts within five seconds."""
    pays = orders(spark, data_dir).where(F.col("event_type") == F.lit("pay")).select("order_id", "seq", "ts")
    receipts = read_table(spark, data_dir, "pay_receipts").select("order_id", "seq", "ts", "channel")
    return reconcile(pays, receipts, "order_id", tolerance)


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

ORDER_TIMEOUT_SQL = """
WITH l AS (
  SELECT *, lead(event_type) OVER w AS nt, lead(ts) OVER w AS nts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN nts IS NOT NULL AND nts - ts < INTERVAL 5 SECOND THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nts IS NOT NULL AND nts - ts < INTERVAL 5 SECOND THEN nts ELSE ts + INTERVAL 5 SECOND END AS event_ts
FROM l
WHERE event_type = 'create' AND NOT (nts IS NOT NULL AND nts - ts < INTERVAL 5 SECOND AND nt <> 'pay')
"""

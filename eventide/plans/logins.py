"""Login jobs: consecutive and repeated failures, failure bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import bucket_index
from eventide.operators.patterns import consecutive_matches
from eventide.operators.prefix import prefix_aggregate
from eventide.operators.sequence import materialize
from eventide.operators.stateful import failure_bursts
from eventide.sources.tables import read_table

FAIL_WITHIN = "5 seconds"


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def fail_triples(events: DataFrame, within: str = FAIL_WITHIN) -> DataFrame:
    """Three adjacent failures of a user under ``within``; one row per match with the three ips."""
    m = consecutive_matches(events, ["user_id"], F.col("event_type") == F.lit("fail"), 3, within, ["ip", "event_type"])
    return m.select(
        "user_id",
        F.col("seq").alias("first_seq"),
        F.col("ts").alias("first_ts"),
        F.col("next2.ts").alias("last_ts"),
        F.col("ip").alias("ip1"),
        F.col("next1.ip").alias("ip2"),
        F.col("next2.ip").alias("ip3"),
    )


def login_fail_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three directly consecutive failed logins of a user within five seconds."""
    return fail_triples(logins(spark, data_dir))


def login_fail_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three failed logins of a user within five seconds; other events in between are skipped."""
    return fail_triples(logins(spark, data_dir).where(F.col("event_type") == F.lit("fail")))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose failures pile up (more than two) without a success in the 5 s after a first failure."""
    return failure_bursts(logins(spark, data_dir), "user_id", "success", FAIL_WITHIN, 2)


def account_takeovers(spark: SparkSession, data_dir: str, min_fails: int = 3) -> DataFrame:
    """Successful logins right after ``min_fails`` failures or more, from an address new to the user.

    Rows are numbered per user, and every run of failures is known by its first row. Both passes go
    hour by hour with earlier hours carried in, so that a user under attack is spread over many tasks.
    """
    hour, order = bucket_index(F.col("ts"), "1 hour"), ["ts", "seq", "event_type", "ip"]
    before = {"n_before": (F.lit(1), "sum"), "last": (F.struct(*order), "max")}
    rows = materialize(prefix_aggregate(logins(spark, data_dir).select("user_id", *order), order, before, keys=["user_id"], bucket=hour))
    after_fail = F.coalesce(F.col("last.event_type") == "fail", F.lit(False))
    run_start = F.when((F.col("event_type") == "fail") & ~after_fail, F.struct("n_before", "ts"))
    runs = prefix_aggregate(rows, ["n_before"], {"run": (run_start, "max")}, keys=["user_id"], bucket=hour)
    n_fails = (F.col("n_before") - F.col("run.n_before")).alias("n_fails")
    after_run = runs.where((F.col("event_type") == "success") & after_fail & F.col("ip").isNotNull()).select(
        "seq", "user_id", "ts", "ip", n_fails, F.col("run.ts").alias("first_fail_ts")
    )
    addresses = rows.where("event_type = 'success'").groupBy(F.col("user_id").alias("user"), F.col("ip").alias("address"))
    first_use = addresses.agg(F.min(F.struct("ts", "seq")).alias("first_use"))
    same = F.col("user_id").eqNullSafe(F.col("user")) & (F.col("ip") == F.col("address")) & (F.struct("ts", "seq") == F.col("first_use"))
    return after_run.where(F.col("n_fails") >= min_fails).join(first_use, same, "left_semi")


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

def _triples_sql(where: str) -> str:
    return f"""
WITH l AS (
  SELECT *, lead(event_type, 1) OVER w AS t1, lead(event_type, 2) OVER w AS t2,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3, lead(ts, 2) OVER w AS ts2
  FROM login_events {where}
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts AS first_ts, ts2 AS last_ts, ip AS ip1, ip2, ip3 FROM l
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts2 - ts < INTERVAL 5 SECOND
"""


LOGIN_FAIL_CONSECUTIVE_SQL = _triples_sql("")
LOGIN_FAIL_REPEATED_SQL = _triples_sql("WHERE event_type = 'fail'")

ACCOUNT_TAKEOVERS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq, event_type, ip NULLS FIRST) AS n FROM login_events),
runs AS (
  SELECT *, coalesce(max(CASE WHEN event_type IS DISTINCT FROM 'fail' THEN n END)
                     OVER (PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS other
  FROM numbered)
SELECT seq, user_id, ts, ip, n - other - 1 AS n_fails,
       (SELECT f.ts FROM numbered f WHERE f.user_id IS NOT DISTINCT FROM r.user_id AND f.n = r.other + 1) AS first_fail_ts
FROM runs r
WHERE event_type = 'success' AND n - other > 3 AND ip IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM numbered e
  WHERE e.user_id IS NOT DISTINCT FROM r.user_id AND e.event_type = 'success' AND e.ip = r.ip AND e.n < r.n)
"""

"""App-marketing jobs: channel counts over sliding windows, click/browse joins, a merged activity stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.operators.windows import sliding_count, tumble
from eventide.sources.tables import read_table


def marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_marketing")


def channel_counts(events: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Rows per (channel, behavior) in sliding windows, uninstalls excluded; NULL channel is its own group."""
    kept = events.where(F.col("behavior") != F.lit("UNINSTALL"))
    out = sliding_count(kept, ["channel", "behavior"], size, slide)
    return out.select("window_start", "window_end", "channel", "behavior", "cnt")


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing actions per channel and behaviour over 5 s windows sliding by 1 s."""
    return channel_counts(marketing(spark, data_dir))


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    m = marketing(spark, data_dir)
    clicks = m.where(F.col("behavior") == F.lit("CLICK")).select(
        "user_id", F.col("seq").alias("click_seq"), F.col("ts").alias("click_ts")
    )
    browses = m.where(F.col("behavior") == F.lit("BROWSE")).select(
        "user_id", F.col("seq").alias("browse_seq"), F.col("ts").alias("browse_ts")
    )
    return clicks, browses


def click_browse_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click paired with the same user's browses in the ten minutes up to it, both ends inclusive."""
    clicks, browses = _sides(spark, data_dir)
    out = interval_join(clicks, browses, ["user_id"], "-10 minutes", 0, left_ts="click_ts", right_ts="browse_ts")
    return out.select("user_id", "click_seq", "click_ts", "browse_seq", "browse_ts")


def click_browse_window_join(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Clicks and browses of the same user in the same 5 s tumbling window, all pairs."""
    clicks, browses = _sides(spark, data_dir)
    l = tumble(clicks, size, "click_ts").drop("click_ts")
    r = tumble(browses, size, "browse_ts").drop("browse_ts", "window_end")
    return l.join(r, on=["user_id", "window_start"], how="inner").select(
        "user_id", "window_start", "window_end", "click_seq", "browse_seq"
    )


def merged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login, order and marketing events as one stream with a common schema, duplicates kept."""
    lg = read_table(spark, data_dir, "login_events").select(
        F.lit("login").alias("source"), "seq", F.col("user_id").alias("entity"), "event_type", "ts"
    )
    od = read_table(spark, data_dir, "order_events").select(
        F.lit("order").alias("source"), "seq", F.col("order_id").alias("entity"), "event_type", "ts"
    )
    mk = marketing(spark, data_dir).select(
        F.lit("marketing").alias("source"), "seq", F.col("user_id").alias("entity"), F.col("behavior").alias("event_type"), "ts"
    )
    return lg.unionByName(od).unionByName(mk)


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

MARKETING_BY_CHANNEL_SQL = """
SELECT to_timestamp(epoch_ms(ts) // 1000 - i) AS window_start, to_timestamp(epoch_ms(ts) // 1000 - i + 5) AS window_end,
       channel, behavior, count(*) AS cnt
FROM app_marketing, range(0, 5) r(i) WHERE behavior <> 'UNINSTALL' GROUP BY ALL
"""

CLICK_BROWSE_INTERVAL_JOIN_SQL = """
SELECT c.user_id, c.seq AS click_seq, c.ts AS click_ts, b.seq AS browse_seq, b.ts AS browse_ts
FROM app_marketing c JOIN app_marketing b
  ON c.user_id = b.user_id AND b.ts BETWEEN c.ts - INTERVAL 10 MINUTE AND c.ts
WHERE c.behavior = 'CLICK' AND b.behavior = 'BROWSE'
"""

CLICK_BROWSE_WINDOW_JOIN_SQL = """
SELECT c.user_id, to_timestamp(epoch_ms(c.ts) // 5000 * 5) AS window_start,
       to_timestamp(epoch_ms(c.ts) // 5000 * 5 + 5) AS window_end, c.seq AS click_seq, b.seq AS browse_seq
FROM app_marketing c JOIN app_marketing b
  ON c.user_id = b.user_id AND epoch_ms(c.ts) // 5000 = epoch_ms(b.ts) // 5000
WHERE c.behavior = 'CLICK' AND b.behavior = 'BROWSE'
"""

MERGED_ACTIVITY_SQL = """
SELECT 'login' AS source, seq, user_id AS entity, event_type, ts FROM login_events
UNION ALL SELECT 'order', seq, order_id, event_type, ts FROM order_events
UNION ALL SELECT 'marketing', seq, user_id, behavior, ts FROM app_marketing
"""

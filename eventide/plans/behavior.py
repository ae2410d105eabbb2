"""User-behaviour jobs: hot items, page views and unique visitors from raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_count, tasks_for, tumble
from eventide.session import job_folder
from eventide.sources.parsers import accepted, parse_behavior
from eventide.sources.sinks import write_apart
from eventide.sources.tables import read_table

HOT_ITEMS_SIZE, HOT_ITEMS_SLIDE, HOT_ITEMS_N = "1 hour", "5 minutes", 3

# A filter of one hash: 1,000,000 users set fewer than 1 % of its bits, which is then its false-positive rate.
FILTER_BITS = 1 << 27


def behavior_rows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """behavior_ingest: every behaviour line parsed, rejected lines flagged with a reason.

    Accepted and rejected lines are written apart under ``folder`` (default: a new job folder).
    """
    return write_apart(parse_behavior(read_table(spark, data_dir, "behavior_lines")), "is_valid", folder or job_folder(spark, "behavior-ingest"))


def page_view_rows(spark: SparkSession, data_dir: str, columns=("user_id", "item_id", "ts")) -> DataFrame:
    """Accepted lines whose behaviour is exactly 'pv', with the named columns."""
    parsed = parse_behavior(read_table(spark, data_dir, "behavior_lines"), columns=[*columns, "behavior"])
    return accepted(parsed).where(F.col("behavior") == F.lit("pv")).select(*columns)


def counting_tasks(spark: SparkSession, data_dir: str) -> int:
    """Tasks that count the windows of all behaviour lines; the number of lines comes from the files' footers."""
    return tasks_for(read_table(spark, data_dir, "behavior_lines").count())


def rank_hot_items(
    views: DataFrame, size: str = HOT_ITEMS_SIZE, slide: str = HOT_ITEMS_SLIDE, n: int = HOT_ITEMS_N, tasks: int | None = None
) -> DataFrame:
    """Top ``n`` items by views per sliding window; ties by item_id ascending."""
    counts = sliding_count(views, ["item_id"], size, slide, tasks=tasks)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_start", "window_end", "item_id", "cnt", F.col("rnk").cast("int"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 most viewed items per one-hour window sliding by five minutes."""
    return rank_hot_items(page_view_rows(spark, data_dir, ["item_id", "ts"]), tasks=counting_tasks(spark, data_dir))


HOT_ITEMS_VIEW = "behavior_page_views"

HOT_ITEMS_SPARK_SQL = f"""
WITH panes AS (
  SELECT item_id, window.start AS pane, count(*) AS n
  FROM {HOT_ITEMS_VIEW} GROUP BY window(ts, '5 minutes'), item_id
), starts AS (
  SELECT item_id, n, explode(transform(sequence(0, 11), k -> pane - make_dt_interval(0, 0, 5 * k))) AS window_start
  FROM (SELECT /*+ REPARTITION({{tasks}}, item_id) */ * FROM panes)
), counts AS (
  SELECT window_start, item_id, sum(n) AS cnt FROM starts GROUP BY window_start, item_id
)
SELECT window_start, window_start + INTERVAL '1' HOUR AS window_end, item_id, cnt, CAST(rnk AS INT) AS rnk
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, item_id) AS rnk FROM counts)
WHERE rnk <= 3
"""


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items ranking as one SQL statement over a view of (item_id, ts)."""
    page_view_rows(spark, data_dir, ["item_id", "ts"]).createOrReplaceTempView(HOT_ITEMS_VIEW)
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(tasks=counting_tasks(spark, data_dir)))


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item in every one-hour window sliding by five minutes."""
    counts = sliding_count(page_view_rows(spark, data_dir, ["item_id", "ts"]), ["item_id"], HOT_ITEMS_SIZE, HOT_ITEMS_SLIDE, tasks=counting_tasks(spark, data_dir))
    return counts.select("window_start", "window_end", "item_id", "cnt")


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour over all users."""
    hourly = tumble(page_view_rows(spark, data_dir, ["ts"]), "1 hour")
    return hourly.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users with a page view per hour."""
    hourly = tumble(page_view_rows(spark, data_dir, ["user_id", "ts"]), "1 hour")
    return hourly.groupBy("window_start", "window_end").agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_hll(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Hourly unique visitors from a mergeable HyperLogLog++ sketch (about 1 % relative error)."""
    hourly = tumble(page_view_rows(spark, data_dir, ["user_id", "ts"]), "1 hour")
    return hourly.groupBy("window_start", "window_end").agg(F.approx_count_distinct("user_id", rsd).alias("uv"))


def unique_visitors_bloom(spark: SparkSession, data_dir: str, bits: int = FILTER_BITS) -> DataFrame:
    """Hourly unique visitors through a membership filter: may undercount, never overcounts.

    With one hash, a user is new to the filter exactly if they set a bit first. So the count is
    the number of bits set, in whatever order users come, and an hour never needs more than ``bits``.
    """
    hourly = tumble(page_view_rows(spark, data_dir, ["user_id", "ts"]), "1 hour")
    bit = F.pmod(F.xxhash64("user_id"), F.lit(bits)).cast("int")
    return hourly.groupBy("window_start", "window_end").agg(F.count_distinct(bit).alias("uv"))


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

BEHAVIOR_PARSED_CTE = """
behavior_split AS (
  SELECT line_no, value,
         CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM behavior_lines),
behavior_parsed AS (
  SELECT line_no, f, value,
         (value <> '' AND len(f) >= 5 AND regexp_matches(f[5], '^[+-]?[0-9]+$')
          AND abs(TRY_CAST(f[5] AS BIGINT)) <= 9223372036854) AS is_valid
  FROM behavior_split),
behavior_ok AS (
  SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
         CAST(f[5] AS BIGINT) AS secs
  FROM behavior_parsed WHERE is_valid),
page_views AS (SELECT line_no, user_id, item_id, secs FROM behavior_ok WHERE behavior = 'pv')
"""

BEHAVIOR_INGEST_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """
SELECT p.line_no, o.user_id, o.item_id, o.category_id, o.behavior, to_timestamp(o.secs) AS ts, p.is_valid,
       CASE WHEN p.value = '' THEN 'empty line'
            WHEN len(p.f) < 5 THEN 'fewer than five fields'
            WHEN NOT regexp_matches(p.f[5], '^[+-]?[0-9]+$') THEN 'time is not a decimal integer'
            WHEN TRY_CAST(p.f[5] AS BIGINT) IS NULL THEN 'time outside bigint'
            WHEN abs(TRY_CAST(p.f[5] AS BIGINT)) > 9223372036854 THEN 'time outside timestamp range' END AS error
FROM behavior_parsed p LEFT JOIN behavior_ok o USING (line_no)
"""
)

HOT_ITEMS_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """,
counts AS (
  SELECT (secs // 300 - i) * 300 AS ws, item_id, count(*) AS cnt
  FROM page_views, range(0, 12) r(i) GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
"""
)

SLIDING_ITEM_COUNTS_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """
SELECT to_timestamp((secs // 300 - i) * 300) AS window_start, to_timestamp((secs // 300 - i) * 300 + 3600) AS window_end,
       item_id, count(*) AS cnt
FROM page_views, range(0, 12) r(i) GROUP BY ALL
"""
)

PAGE_VIEWS_HOURLY_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """
SELECT to_timestamp(secs // 3600 * 3600) AS window_start, to_timestamp(secs // 3600 * 3600 + 3600) AS window_end,
       count(*) AS pv
FROM page_views GROUP BY ALL
"""
)

UNIQUE_VISITORS_HOURLY_SQL = (
    "WITH " + BEHAVIOR_PARSED_CTE + """
SELECT to_timestamp(secs // 3600 * 3600) AS window_start, to_timestamp(secs // 3600 * 3600 + 3600) AS window_end,
       count(DISTINCT user_id) AS uv
FROM page_views GROUP BY ALL
"""
)

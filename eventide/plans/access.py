"""Web-server log jobs: parse raw lines, rank URLs per sliding minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_count
from eventide.session import job_folder
from eventide.sources.parsers import accepted, parse_access_log
from eventide.sources.sinks import write_apart
from eventide.sources.tables import read_table

HOT_URLS_SIZE, HOT_URLS_SLIDE, HOT_URLS_N = "1 minute", "5 seconds", 3


def access_log_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every log line parsed; rejected lines flagged with a reason.

    Accepted and rejected lines are written apart under ``folder`` (default: a new job folder).
    """
    return write_apart(parse_access_log(read_table(spark, data_dir, "access_log_lines")), "is_valid", folder or job_folder(spark, "access-log-ingest"))


def rank_urls(requests: DataFrame, size: str = HOT_URLS_SIZE, slide: str = HOT_URLS_SLIDE, n: int = HOT_URLS_N) -> DataFrame:
    """Top ``n`` URLs by requests per sliding window; ties by url ascending."""
    counts = sliding_count(requests, ["url"], size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", "url", "cnt", F.col("rnk").cast("int"))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 requested URLs per one-minute window sliding by five seconds, any method."""
    parsed = parse_access_log(read_table(spark, data_dir, "access_log_lines"), columns=["url", "ts"])
    return rank_urls(accepted(parsed))


def client_peak_rates(spark: SparkSession, data_dir: str, span: str = "60 seconds") -> DataFrame:
    """Per client: all its requests, the most in any ``span``, and when the first such span began.

    Requests are added up per client and time first. A client's hours are looked at apart, each
    with the span after it, so that one very busy client is spread over many tasks.
    """
    length, hour = micros(span), micros("1 hour")
    if length > hour:
        raise ValueError("the span may be an hour at most")
    requests = accepted(parse_access_log(read_table(spark, data_dir, "access_log_lines"), columns=["ip", "ts"]))
    times = requests.groupBy("ip", F.unix_micros("ts").alias("us")).agg(F.count("*").alias("n"))
    own, into = F.floor(F.col("us") / hour), F.pmod("us", F.lit(hour))
    times = times.withColumn("own", own).withColumn("hour", F.explode(F.when(into < length, F.array(own, own - 1)).otherwise(F.array(own))))
    ahead = Window.partitionBy("ip", "hour").orderBy("us").rangeBetween(0, length - 1)
    loads = times.withColumn("load", F.sum("n").over(ahead)).where("hour = own")
    peaks = loads.groupBy("ip").agg(F.sum("n").alias("requests"), F.max(F.struct("load", (-F.col("us")).alias("before"))).alias("top"))
    return peaks.select("ip", "requests", F.col("top.load").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_start"))


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

ACCESS_PARSED_CTE = """
access_split AS (
  SELECT line_no, value,
         CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM access_log_lines),
access_parsed AS (
  SELECT line_no, f, value,
         CASE WHEN len(f) >= 7 AND regexp_matches(f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[4] || ' +0000', '%d/%m/%Y:%H:%M:%S %z') END AS ts
  FROM access_split),
access_ok AS (
  SELECT line_no, f[1] AS ip, f[3] AS user_id, ts, f[6] AS method, f[7] AS url FROM access_parsed WHERE ts IS NOT NULL)
"""

ACCESS_LOG_INGEST_SQL = (
    "WITH " + ACCESS_PARSED_CTE + """
SELECT p.line_no, o.ip, o.user_id, o.ts, o.method, o.url, o.line_no IS NOT NULL AS is_valid,
       CASE WHEN p.value = '' THEN 'empty line'
            WHEN len(p.f) < 7 THEN 'fewer than seven fields'
            WHEN NOT regexp_matches(p.f[4], '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN 'time does not match dd/MM/yyyy:HH:mm:ss'
            WHEN p.ts IS NULL THEN 'time is not a real date and time' END AS error
FROM access_parsed p LEFT JOIN access_ok o USING (line_no)
"""
)

HOT_URLS_SQL = (
    "WITH " + ACCESS_PARSED_CTE + """,
counts AS (
  SELECT (epoch(ts)::BIGINT // 5 - i) * 5 AS ws, url, count(*) AS cnt
  FROM access_ok, range(0, 12) r(i) GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, url, cnt,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3
"""
)

CLIENT_PEAK_RATES_SQL = (
    "WITH " + ACCESS_PARSED_CTE + """,
loads AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY epoch(ts)::BIGINT RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS load FROM access_ok)
SELECT ip, count(*) AS requests, max(load) AS peak, arg_min(ts, (-load, ts)) AS peak_start FROM loads GROUP BY ip
"""
)

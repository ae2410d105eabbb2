"""Keyed event-time jobs over 'key seconds' lines: watermarks, late data, early and timer firings.

Arrival order is ``line_no`` across both feeds.  The watermark a line meets is
the largest event time among accepted lines that arrived before it, minus the
allowed delay, minus one millisecond; it is global, not per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators.watermarks import flag_closed_window, flag_late_rows, with_union_watermark, with_watermark_column
from eventide.operators.windows import tumble
from eventide.session import job_folder
from eventide.sources.parsers import accepted, parse_keyed_times
from eventide.sources.sinks import write_apart
from eventide.sources.tables import read_table


def keyed_times_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every 'key seconds' line parsed; rejected lines flagged with a reason.

    Accepted and rejected lines are written apart under ``folder`` (default: a new job folder).
    """
    return write_apart(parse_keyed_times(read_table(spark, data_dir, "keyed_time_lines")), "is_valid", folder or job_folder(spark, "keyed-times-ingest"))


def keyed_events(spark: SparkSession, data_dir: str, columns=("line_no", "feed", "key", "ts")) -> DataFrame:
    """Accepted keyed events with the named columns (line_no, feed, key, ts)."""
    return accepted(parse_keyed_times(read_table(spark, data_dir, "keyed_time_lines"), columns=list(columns)))


def watermark_audit(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """The watermark every accepted event meets on arrival."""
    marked = with_watermark_column(keyed_events(spark, data_dir), order_col="line_no", delay=delay)
    return marked.select("line_no", "key", "ts", "watermark")


def union_watermark(spark: SparkSession, data_dir: str, delay: str | int = 0) -> DataFrame:
    """Watermark of the union of feed_a and feed_b: the smaller of the feeds' own watermarks."""
    marked = with_union_watermark(
        keyed_events(spark, data_dir), order_col="line_no", source_col="feed", sources=["feed_a", "feed_b"], delay=delay
    )
    return marked.select("line_no", "feed", "key", "ts", "watermark")


def late_rows(events: DataFrame, delay: str | int = 0) -> DataFrame:
    """Events with ``is_late``: behind the watermark on arrival."""
    marked = with_watermark_column(events, order_col="line_no", delay=delay)
    return marked.withColumn("is_late", flag_late_rows(marked))


def late_rows_split(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """On-time and late events, flagged, and written apart under ``folder`` (default: a new job folder)."""
    rows = late_rows(keyed_events(spark, data_dir)).select("line_no", "key", "ts", "is_late")
    return write_apart(rows, "is_late", folder or job_folder(spark, "late-rows"))


def closed_window_rows(events: DataFrame, size: str | int, delay: str | int) -> DataFrame:
    """Events with their tumbling window and ``is_late``: the window had closed on arrival."""
    marked = tumble(with_watermark_column(events, order_col="line_no", delay=delay), size)
    return marked.withColumn("is_late", flag_closed_window(marked, window_end_col="window_end"))


def count_open_windows(events: DataFrame, size: str | int, delay: str | int) -> DataFrame:
    kept = closed_window_rows(events, size, delay).where(~F.col("is_late"))
    return kept.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def late_windows_split(
    spark: SparkSession, data_dir: str, size: str = "10 seconds", delay: str | int = 0, folder: str | None = None
) -> DataFrame:
    """Counts per key and 10 s window; lines of closed windows go to the late output instead.

    Lines are written apart under ``folder`` (default: a new job folder), those of closed
    windows with ``is_late=true``.
    """
    rows = closed_window_rows(keyed_events(spark, data_dir), size, delay)
    columns = ["line_no", "key", "ts", "window_start", "window_end", "is_late"]
    written = write_apart(rows.select(columns), "is_late", folder or job_folder(spark, "late-windows"))
    return written.where(~F.col("is_late")).groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def late_window_lines(spark: SparkSession, data_dir: str, size: str = "10 seconds", delay: str | int = 0) -> DataFrame:
    """The late output of late_windows_split: lines whose window had closed, with line_no."""
    rows = closed_window_rows(keyed_events(spark, data_dir), size, delay)
    return rows.where(F.col("is_late")).select("line_no", "key", "ts", "window_start", "window_end")


def window_count_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key per 5 s window with 5 s of allowed disorder; events of closed windows dropped."""
    return count_open_windows(keyed_events(spark, data_dir), "5 seconds", "5 seconds")


def window_updates(events: DataFrame, size: str | int, delay: str | int, lateness: str | int) -> DataFrame:
    """Window counts emitted once on time, then once more for every accepted late event.

    With ``e`` the window's last instant and ``W`` the watermark a line meets, a
    line is on time when ``W`` is NULL or ``e > W``, accepted late when
    ``e + lateness > W``, otherwise dropped.  Because the watermark never
    decreases along arrival order, a window's on-time lines all arrive before its
    late ones, so each emission's count is the on-time count plus the late
    lines' running number.
    """
    marked = tumble(with_watermark_column(events, order_col="line_no", delay=delay), size)
    last = F.unix_micros(F.col("window_end")) - F.lit(1000)
    wm = F.unix_micros(F.col("watermark"))
    on_time = F.col("watermark").isNull() | (last > wm)
    late_ok = ~on_time & (last + F.lit(micros(lateness)) > wm)
    kept = marked.withColumn("__on", on_time.cast("int")).withColumn("__late", late_ok.cast("int")).where(on_time | late_ok)
    group = ["key", "window_start", "window_end"]
    w_all = Window.partitionBy(*group)
    w_run = Window.partitionBy(*group).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        kept.withColumn("__n_on", F.sum("__on").over(w_all))
        .withColumn("__k", F.sum("__on").over(w_run))
        .withColumn("__j", F.sum("__late").over(w_run))
    )
    # one emission per late line, plus the first result on the window's last on-time line
    last_on_time = (F.col("__on") == 1) & (F.col("__k") == F.col("__n_on"))
    emitted = numbered.where(last_on_time | (F.col("__late") == 1))
    return emitted.select(
        *group,
        F.when(F.col("__late") == 1, F.col("__n_on") + F.col("__j")).otherwise(F.col("__n_on")).cast("bigint").alias("cnt"),
        F.when(F.col("__late") == 1, (F.col("__n_on") > 0) | (F.col("__j") > 1)).otherwise(F.lit(False)).alias("is_update"),
    )


def late_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s window counts with 5 s delay, emitted on time and updated for late events within 5 s of lateness."""
    return window_updates(keyed_events(spark, data_dir), "5 seconds", "5 seconds", "5 seconds")


def early_counts(events: DataFrame, size: str | int, step: str | int) -> DataFrame:
    """Cumulative window counts at every step of event time, then a final count at the window end.

    Rows are counted per (key, window) in one aggregation with one conditional sum
    per step slot; ticks are then generated from that single row.  A tick's count
    is the number of rows with ``ts < tick``; ticks with no rows yet are omitted.
    """
    size_us, step_us = micros(size), micros(step)
    if size_us % step_us:
        raise ValueError("size must be a multiple of step")
    slots = size_us // step_us
    windowed = tumble(events, size)
    slot = ((F.unix_micros(F.col("ts")) - F.unix_micros(F.col("window_start"))) / F.lit(step_us)).cast("int")
    windowed = windowed.withColumn("__slot", slot)
    per_slot = [F.sum(F.when(F.col("__slot") == i, 1).otherwise(0)).cast("bigint").alias(f"__s{i}") for i in range(slots)]
    counts = windowed.groupBy("key", "window_start").agg(*per_slot)
    cumulative, running = [], F.lit(0).cast("bigint")
    for i in range(slots):
        running = running + F.col(f"__s{i}")
        cumulative.append(running)
    ticks = F.arrays_zip(F.sequence(F.lit(1), F.lit(slots)).alias("k"), F.array(*cumulative).alias("c"))
    out = counts.select("key", "window_start", F.explode(ticks).alias("__t"))
    return out.select(
        "key",
        "window_start",
        F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.col("__t.k").cast("bigint") * F.lit(step_us)).alias("tick"),
        F.col("__t.c").alias("cnt"),
        (F.col("__t.k") == F.lit(slots)).alias("is_final"),
    ).where(F.col("cnt") > 0)


def early_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative counts of 5 s windows at every whole second of event time, then a final count."""
    return early_counts(keyed_events(spark, data_dir, ["key", "ts"]), "5 seconds", "1 second")


def timers(events: DataFrame, keys: list[str], ts_col: str, after: str | int) -> DataFrame:
    """One timer per key at each event time plus ``after``; equal timers of a key merge."""
    fire = F.timestamp_micros(F.unix_micros(F.col(ts_col)) + F.lit(micros(after))).alias("fire_ts")
    return events.select(*keys, fire).distinct()


def event_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timers per key ten seconds after each event time, merged."""
    return timers(keyed_events(spark, data_dir, ["key", "ts"]), ["key"], "ts", "10 seconds")


def wallclock_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time timers per key ten seconds after each event's arrival.

    A batch read handles every line at the same wall-clock instant, so each key
    gets one timer at that instant plus ten seconds; a stream gives each
    micro-batch its own instant (see ``plans.streams.wallclock_timers_stream``).
    """
    arrived = keyed_events(spark, data_dir).withColumn("arrival_ts", F.current_timestamp())
    return timers(arrived, ["key"], "arrival_ts", "10 seconds")


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

KEYED_PARSED_CTE = """
keyed_split AS (
  SELECT line_no, feed, value,
         CASE WHEN value = '' THEN [''] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM keyed_time_lines),
keyed_parsed AS (
  SELECT line_no, feed, f, value,
         (len(f) >= 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND abs(TRY_CAST(f[2] AS BIGINT)) <= 9223372036854) AS is_valid
  FROM keyed_split),
keyed_ok AS (
  SELECT line_no, feed, f[1] AS key, to_timestamp(TRY_CAST(f[2] AS BIGINT)) AS ts FROM keyed_parsed WHERE is_valid),
keyed_wm AS (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM keyed_ok)
"""

KEYED_TIMES_INGEST_SQL = (
    "WITH " + KEYED_PARSED_CTE + """
SELECT p.line_no, p.feed, o.key, o.ts, p.is_valid,
       CASE WHEN p.value = '' THEN 'empty line'
            WHEN len(p.f) < 2 THEN 'missing time'
            WHEN NOT regexp_matches(p.f[2], '^[+-]?[0-9]+$') THEN 'time is not a decimal integer'
            WHEN TRY_CAST(p.f[2] AS BIGINT) IS NULL THEN 'time outside bigint'
            WHEN abs(TRY_CAST(p.f[2] AS BIGINT)) > 9223372036854 THEN 'time outside timestamp range' END AS error
FROM keyed_parsed p LEFT JOIN keyed_ok o USING (line_no)
"""
)

WATERMARK_AUDIT_SQL = (
    "WITH " + KEYED_PARSED_CTE + """
SELECT line_no, key, ts, max_before - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND AS watermark FROM keyed_wm
"""
)

UNION_WATERMARK_SQL = (
    "WITH " + KEYED_PARSED_CTE + """,
per_feed AS (
  SELECT *,
    max(CASE WHEN feed = 'feed_a' THEN ts END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ma,
    max(CASE WHEN feed = 'feed_b' THEN ts END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM keyed_ok)
SELECT line_no, feed, key, ts,
       CASE WHEN ma IS NULL OR mb IS NULL THEN NULL ELSE least(ma, mb) - INTERVAL 1 MILLISECOND END AS watermark
FROM per_feed
"""
)

LATE_ROWS_SPLIT_SQL = (
    "WITH " + KEYED_PARSED_CTE + """
SELECT line_no, key, ts, coalesce(ts < max_before - INTERVAL 1 MILLISECOND, false) AS is_late FROM keyed_wm
"""
)


def _closed_windows_sql(size_s: int, delay_s: int) -> str:
    return (
        "WITH " + KEYED_PARSED_CTE + f""",
w AS (
  SELECT key, to_timestamp(epoch(ts)::BIGINT // {size_s} * {size_s}) AS window_start,
         to_timestamp(epoch(ts)::BIGINT // {size_s} * {size_s} + {size_s}) AS window_end,
         max_before - INTERVAL {delay_s} SECOND - INTERVAL 1 MILLISECOND AS wm
  FROM keyed_wm)
SELECT key, window_start, window_end, count(*) AS cnt FROM w
WHERE NOT coalesce(window_end - INTERVAL 1 MILLISECOND <= wm, false)
GROUP BY ALL
"""
    )


LATE_WINDOWS_SPLIT_SQL = _closed_windows_sql(10, 0)
WINDOW_COUNT_WATERMARK_SQL = _closed_windows_sql(5, 5)

LATE_WINDOW_UPDATES_SQL = (
    "WITH " + KEYED_PARSED_CTE + """,
w AS (
  SELECT line_no, key, to_timestamp(epoch(ts)::BIGINT // 5 * 5) AS window_start,
         to_timestamp(epoch(ts)::BIGINT // 5 * 5 + 5) AS window_end,
         max_before - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND AS wm
  FROM keyed_wm),
s AS (
  SELECT *, (wm IS NULL OR window_end - INTERVAL 1 MILLISECOND > wm) AS on_time,
         (wm IS NOT NULL AND window_end - INTERVAL 1 MILLISECOND <= wm
          AND window_end - INTERVAL 1 MILLISECOND + INTERVAL 5 SECOND > wm) AS late_ok
  FROM w),
n AS (
  SELECT *, sum(on_time::INT) OVER (PARTITION BY key, window_start) AS n_on,
         sum(late_ok::INT) OVER (PARTITION BY key, window_start ORDER BY line_no) AS j
  FROM s WHERE on_time OR late_ok)
SELECT key, window_start, window_end, count(*) AS cnt, false AS is_update FROM n WHERE on_time GROUP BY ALL
UNION ALL
SELECT key, window_start, window_end, n_on + j AS cnt, (n_on > 0 OR j > 1) AS is_update FROM n WHERE late_ok
"""
)

EARLY_WINDOW_COUNTS_SQL = (
    "WITH " + KEYED_PARSED_CTE + """,
w AS (SELECT key, epoch(ts)::BIGINT // 5 * 5 AS ws, epoch(ts)::BIGINT AS s FROM keyed_ok),
t AS (SELECT key, ws, k, count(*) FILTER (WHERE s < ws + k) AS cnt FROM w, range(1, 6) r(k) GROUP BY ALL)
SELECT key, to_timestamp(ws) AS window_start, to_timestamp(ws + k) AS tick, cnt, k = 5 AS is_final FROM t WHERE cnt > 0
"""
)

EVENT_TIME_TIMERS_SQL = (
    "WITH " + KEYED_PARSED_CTE + """
SELECT DISTINCT key, ts + INTERVAL 10 SECOND AS fire_ts FROM keyed_ok
"""
)

LATE_WINDOW_LINES_SQL = (
    "WITH " + KEYED_PARSED_CTE + """
SELECT line_no, key, ts, to_timestamp(epoch(ts)::BIGINT // 10 * 10) AS window_start,
       to_timestamp(epoch(ts)::BIGINT // 10 * 10 + 10) AS window_end
FROM keyed_wm
WHERE coalesce(to_timestamp(epoch(ts)::BIGINT // 10 * 10 + 10) - INTERVAL 1 MILLISECOND <= max_before - INTERVAL 1 MILLISECOND, false)
"""
)

"""Windowed aggregation on event time: tumbling and sliding windows aligned to the epoch.

Sliding windows are computed from panes: rows are first counted per
(key, slide-sized pane) with map-side partial aggregation, and only the pane
counts are expanded to the size/slide windows that contain them.  Each row is
hashed once instead of size/slide times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import micros


def tumble(df: DataFrame, size: str | int, ts_col: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding each row."""
    step = micros(size)
    us = F.unix_micros(F.col(ts_col))
    start = us - F.pmod(us, F.lit(step))
    return df.withColumn("window_start", F.timestamp_micros(start)).withColumn(
        "window_end", F.timestamp_micros(start + F.lit(step))
    )


def window_aggregate(
    df: DataFrame, keys: Sequence[str], size: str | int, aggs: Sequence[Column], ts_col: str = "ts"
) -> DataFrame:
    """Aggregates per key and tumbling window: one row per (keys, window) holding a row."""
    return tumble(df, size, ts_col).groupBy(*keys, "window_start", "window_end").agg(*aggs)


#: Rows whose windows one task counts at a time.
ROWS_PER_TASK = 1 << 17


def tasks_for(rows: int) -> int:
    """Tasks to spread ``rows`` over where each becomes many windows.

    Adaptive execution merges partitions by the size they have before, so their number is given.
    """
    return rows // ROWS_PER_TASK + 1


def sliding_count(
    df: DataFrame, keys: Sequence[str], size: str | int, slide: str | int, ts_col: str = "ts", name: str = "cnt", tasks: int | None = None
) -> DataFrame:
    """Rows per key and sliding window ``[start, start + size)``, start a multiple of ``slide``.

    A row belongs to every window holding its time.  Windows without rows are absent.
    ``tasks`` (see :func:`tasks_for`) bounds the memory of a task on large inputs with many keys.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    per = size_us // slide_us
    us = F.unix_micros(F.col(ts_col))
    panes = (
        df.select(*keys, (us - F.pmod(us, F.lit(slide_us))).alias("__pane"))
        .groupBy(*keys, "__pane")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    if per == 1:
        windows = panes.withColumn("__start", F.col("__pane"))
        out = windows.select(*keys, "__start", F.col("__n").alias(name))
    else:
        windows = (panes.repartition(tasks, *keys) if tasks and keys else panes).withColumn(
            "__start", F.explode(F.sequence(F.col("__pane") - F.lit((per - 1) * slide_us), F.col("__pane"), F.lit(slide_us)))
        )
        out = windows.groupBy(*keys, "__start").agg(F.sum("__n").alias(name))
    return out.select(
        F.timestamp_micros(F.col("__start")).alias("window_start"),
        F.timestamp_micros(F.col("__start") + F.lit(size_us)).alias("window_end"),
        *keys,
        F.col(name).cast("bigint").alias(name),
    )

"""Sliding-window counts on a stream with exact per-row lateness, each window emitted once when it closes.

A row counts in a window when the window's end is later than ``M - delay``,
where ``M`` is the largest event time among earlier rows that advance event
time (NULL for the first such row: then it counts).  A window is final once
``M - delay`` reaches its end: no later row can count in it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from pyspark import StorageLevel

from eventide.operators.prefix import arrival_max_before, bucket_from_stats
from eventide.operators.windows import tasks_for
from eventide.streaming.ledger import FINAL_BATCH, BatchLedger


def _lit_us(v: int | None):
    return F.lit(v).cast("bigint")


class WindowedCounts:
    """Micro-batch handler for per-key sliding-window counts.

    ``prepare(batch)`` returns rows with ``order`` (arrival order within the
    batch), ``ts``, boolean ``advances`` (the row moves event time) and
    ``counted`` (the row is counted), plus the key columns.  ``finalize(counts)``
    turns closed windows' counts (keys, window_start, window_end, cnt) into output rows.
    """

    def __init__(
        self,
        ledger: BatchLedger,
        prepare: Callable[[DataFrame], DataFrame],
        key_fields: Sequence[T.StructField],
        size: str | int,
        slide: str | int,
        finalize: Callable[[DataFrame], DataFrame],
        *,
        order: str,
        delay: str | int = 0,
    ):
        self.ledger, self.prepare, self.finalize, self.order = ledger, prepare, finalize, order
        self.keys = [f.name for f in key_fields]
        self.size, self.slide, self.delay = micros(size), micros(slide), micros(delay)
        if self.size % self.slide:
            raise ValueError("size must be a multiple of slide")
        self.partial_schema = T.StructType(
            [*key_fields, T.StructField("start_us", T.LongType()), T.StructField("cnt", T.LongType(), False)]
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(rows, batch_id)
        finally:
            rows.unpersist()

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        m_prev = self.ledger.high_before(batch_id)
        us = F.unix_micros(F.col("ts"))
        stats = rows.agg(
            F.min(self.order).alias("lo"), F.max(self.order).alias("hi"), F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("advances"), us)).alias("top"),
        ).first()
        bucket = bucket_from_stats(self.order, stats["lo"], stats["hi"], stats["n"])
        marked = arrival_max_before(rows, self.order, {"__m": F.when(F.col("advances"), us)}, bucket=bucket)
        m_row = F.greatest(F.col("__m"), _lit_us(m_prev))
        pane = us - F.pmod(us, F.lit(self.slide))
        # Windows [start, start + size) hold a row from the pane's last size / slide starts on, and are still
        # open to it if they end after __m - delay. Rows are counted per pane and first window, then spread.
        closed = F.col("__m") - F.lit(self.delay + self.size)
        first = F.greatest(pane - F.lit(self.size - self.slide), closed - F.pmod(closed, F.lit(self.slide)) + F.lit(self.slide))
        counted = marked.where(F.col("counted")).withColumn("__m", m_row)
        panes = counted.select(*self.keys, pane.alias("__pane"), first.alias("__first")).where("__first <= __pane")
        panes = panes.groupBy(*self.keys, "__pane", "__first").agg(F.count(F.lit(1)).alias("cnt"))
        starts = F.explode(F.sequence("__first", "__pane", F.lit(self.slide))).alias("start_us")
        still_open = self._open_windows(self.ledger.last_batch(batch_id), m_prev)
        tasks = tasks_for(stats["n"] + still_open.count() * self.slide // self.size)
        counts = still_open.unionByName(panes.select(*self.keys, starts, "cnt")).repartition(tasks, *self.keys, "start_us")
        self.ledger.write(counts.groupBy(*self.keys, "start_us").agg(F.sum("cnt").alias("cnt")), "windows", batch_id)
        high = max([v for v in (m_prev, stats["top"]) if v is not None], default=None)
        if high is not None:
            end = F.col("start_us") + F.lit(self.size)
            self._emit(self.ledger.read_batch("windows", self.partial_schema, batch_id).where(end <= F.lit(high - self.delay)), batch_id)
        self.ledger.record_high(batch_id, high)

    def _open_windows(self, batch_id: int | None, high: int | None) -> DataFrame:
        """Counts of the windows that were still open after a batch."""
        counts = self.ledger.read_batch("windows", self.partial_schema, batch_id)
        return counts if high is None else counts.where(F.col("start_us") + F.lit(self.size) > F.lit(high - self.delay))

    def _emit(self, counts: DataFrame, batch_id: int) -> None:
        counts = counts.select(
            *self.keys,
            F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + F.lit(self.size)).alias("window_end"),
            "cnt",
        )
        self.ledger.write(self.finalize(counts), "output", batch_id)

    def flush(self) -> None:
        """End of input: emit every window not emitted yet."""
        last = self.ledger.last_batch()
        if last is not None:
            self._emit(self._open_windows(last, self.ledger.high_before(FINAL_BATCH)), FINAL_BATCH)

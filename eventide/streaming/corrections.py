"""Window counts published when a window closes and corrected by late rows for a while longer."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from eventide.operators.prefix import arrival_max_before, bucket_from_stats
from eventide.streaming.keyed import batch_high, batch_stats
from eventide.streaming.ledger import FINAL_BATCH, BatchLedger

MILLI = 1000
KINDS = ["on_time", "late", "dropped"]
WINDOW_FIELDS = [T.StructField("key", T.StringType()), T.StructField("start_us", T.LongType())]
COUNT_SCHEMA = T.StructType([*WINDOW_FIELDS, *[T.StructField(k, T.LongType()) for k in KINDS]])
OPEN_SCHEMA = T.StructType([*WINDOW_FIELDS, T.StructField("cnt", T.LongType()), T.StructField("changed", T.BooleanType())])


class CorrectedCounts:
    """Micro-batch handler over rows (line_no, key, ts), in line_no order.

    Outputs, each written per batch: ``published`` (a window's count once it closes, and again whenever
    late rows change it), ``dropped`` (rows too late even for that) and ``counts`` (rows per window and kind).
    Only windows that rows can still change are carried to the next batch.
    """

    def __init__(self, ledger: BatchLedger, size: str | int, delay: str | int, lateness: str | int):
        self.ledger, self.size, self.delay, self.lateness = ledger, micros(size), micros(delay), micros(lateness)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        m_prev = self.ledger.high_before(batch_id)
        rows = batch.select("line_no", "key", "ts").persist(StorageLevel.MEMORY_AND_DISK)
        stats = batch_stats(rows, "line_no")
        us = F.unix_micros("ts")
        bucket = bucket_from_stats("line_no", stats["lo"], stats["hi"], stats["n"])
        marked = arrival_max_before(rows, "line_no", {"__m": us}, bucket=bucket)
        watermark = F.greatest("__m", F.lit(m_prev).cast("bigint")) - F.lit(self.delay + MILLI)
        start = us - F.pmod(us, F.lit(self.size))
        last = start + F.lit(self.size - MILLI)
        kind = F.when(watermark.isNull() | (last > watermark), "on_time").when(last + F.lit(self.lateness) > watermark, "late")
        lines = marked.select("line_no", "key", "ts", start.alias("start_us"), kind.otherwise("dropped").alias("kind"))
        self.ledger.write(lines.where("kind = 'dropped'").select("line_no", "key", "ts"), "dropped", batch_id)
        counts = lines.groupBy("key", "start_us").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
        self.ledger.write(counts, "counts", batch_id)
        rows.unpersist()

        high = batch_high(stats, m_prev)
        counted = F.col("on_time") + F.col("late")
        new = self.ledger.read_batch("counts", COUNT_SCHEMA, batch_id).where(counted > 0)
        carried = self._carried(self.ledger.last_batch(batch_id), m_prev)
        windows = carried.unionByName(new.select("key", "start_us", counted.alias("cnt"), F.lit(True).alias("changed")))
        windows = windows.groupBy("key", "start_us").agg(F.sum("cnt").alias("cnt"), F.max("changed").alias("changed"))
        self.ledger.write(windows, "windows", batch_id)
        if high is not None:
            self._publish(self.ledger.read_batch("windows", OPEN_SCHEMA, batch_id).where(self._closed(high)), batch_id)
        self.ledger.record_high(batch_id, high)

    def _closed(self, high: int, lateness: int = 0):
        return F.col("start_us") + F.lit(self.size + lateness) <= F.lit(high - self.delay)

    def _carried(self, batch_id: int | None, high: int | None) -> DataFrame:
        """Windows that rows can still change after a batch; ``changed`` marks those not published as they are."""
        windows = self.ledger.read_batch("windows", OPEN_SCHEMA, batch_id)
        if high is None:
            return windows
        return windows.where(~self._closed(high, self.lateness)).withColumn("changed", F.col("changed") & ~self._closed(high))

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        self.ledger.write(windows.where("changed").select("key", "start_us", "cnt"), "published", batch_id)

    def flush(self) -> None:
        """End of input closes every window."""
        self._publish(self._carried(self.ledger.last_batch(), self.ledger.high_before(FINAL_BATCH)), FINAL_BATCH)

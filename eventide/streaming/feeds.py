"""Windows over several live feeds, held open until the slowest feed has passed them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from eventide.operators.prefix import arrival_max_before
from eventide.streaming.ledger import FINAL_BATCH, BatchLedger

MILLI = 1000
_HIGHS = T.StructType([T.StructField("feed", T.StringType()), T.StructField("high_us", T.LongType())])


class FeedWindows:
    """Micro-batch handler over rows (line_no, feed, key, ts), in line_no order over all feeds.

    A row's watermark is the smallest of the feeds' largest earlier times; there is none until every feed has
    a row. Outputs, each written per batch: ``published`` (a window's rows per feed, once, when the
    watermark has passed it) and ``late`` (rows of windows that had closed on their arrival).
    Only open windows are carried to the next batch.
    """

    def __init__(self, ledger: BatchLedger, feeds: Sequence[str], size: str | int, delay: str | int = 0):
        self.ledger, self.feeds, self.size, self.delay = ledger, list(feeds), micros(size), micros(delay)
        self.schema = T.StructType.fromDDL("key string, start_us bigint, " + ", ".join(f"n{k} bigint" for k in range(len(self.feeds))))

    def _highs(self, batch_id: int | None) -> dict[str, int]:
        return {r["feed"]: r["high_us"] for r in self.ledger.read_batch("highs", _HIGHS, batch_id).collect()}  # a row per feed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last = self.ledger.last_batch(batch_id)
        before, us = self._highs(last), F.unix_micros("ts")
        self.ledger.write(batch.select("line_no", "feed", "key", "ts"), "rows", batch_id)
        rows = self.ledger.read_batch("rows", T.StructType.fromDDL("line_no bigint, feed string, key string, ts timestamp"), batch_id)

        marked = arrival_max_before(rows, "line_no", {f"__m{k}": F.when(F.col("feed") == feed, us) for k, feed in enumerate(self.feeds)})
        highs = [F.greatest(f"__m{k}", F.lit(before.get(feed)).cast("bigint")) for k, feed in enumerate(self.feeds)]
        known = F.lit(True)
        for high in highs:
            known = known & high.isNotNull()
        watermark = F.array_min(F.array(*highs)) - F.lit(self.delay + MILLI)
        start = us - F.pmod(us, F.lit(self.size))
        late = known & (start + F.lit(self.size - MILLI) <= watermark)
        lines = marked.select("line_no", "feed", "key", "ts", start.alias("start_us"), F.coalesce(late, F.lit(False)).alias("late"))
        self.ledger.write(lines.where("late").select("line_no", "feed", "key", "ts"), "late", batch_id)

        counts = [F.count_if(F.col("feed") == feed).alias(f"n{k}") for k, feed in enumerate(self.feeds)]
        new = lines.where("NOT late").groupBy("key", "start_us").agg(*counts)
        sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(len(self.feeds))]
        self.ledger.write(self._open(last).unionByName(new).groupBy("key", "start_us").agg(*sums), "windows", batch_id)
        after = before | {r["feed"]: max(r["high"], before.get(r["feed"], r["high"])) for r in rows.groupBy("feed").agg(F.max(us).alias("high")).collect()}
        self.ledger.write(self.ledger.spark.createDataFrame(list(after.items()), _HIGHS), "highs", batch_id)
        windows = self.ledger.read_batch("windows", self.schema, batch_id)
        self.ledger.write(windows.where(self._closed(after)), "published", batch_id)
        self.ledger.record_high(batch_id, max(after.values(), default=None))

    def _closed(self, highs: dict[str, int]):
        if any(feed not in highs for feed in self.feeds):
            return F.lit(False)
        return F.col("start_us") + F.lit(self.size) <= F.lit(min(highs[feed] for feed in self.feeds) - self.delay)

    def _open(self, batch_id: int | None) -> DataFrame:
        return self.ledger.read_batch("windows", self.schema, batch_id).where(~self._closed(self._highs(batch_id)))

    def flush(self) -> None:
        """End of input closes every window."""
        self.ledger.write(self._open(self.ledger.last_batch()), "published", FINAL_BATCH)

    def published(self) -> DataFrame:
        return self.ledger.read("published", self.schema)

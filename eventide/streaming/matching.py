"""One-to-one matching of two event streams, with unmatched rows reported when their wait expires."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from eventide.operators.sequence import materialize
from eventide.operators.stateful import match_segments, pending_segments
from eventide.streaming.ledger import FINAL_BATCH, BatchLedger

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("side", T.IntegerType()),
        T.StructField("channel", T.StringType()),
    ]
)


class Matching:
    """Micro-batch handler over the rows of both sides, told apart by ``side`` (0 or 1).

    Event time is the newest time that both sides have reached, less ``wait`` for rows out of order.
    A key's rows are settled together once event time is past the tolerance after the last of them;
    the others wait for the next batch, which reads these alone. So every row is reported once, and
    unless rows come later than ``wait``, pairs are those that matching the whole tables gives.
    """

    def __init__(self, ledger: BatchLedger, key: str, tolerance: str | int, wait: str | int):
        self.ledger, self.key, self.tolerance, self.wait = ledger, key, tolerance, micros(wait)
        self.sides = [BatchLedger(ledger.spark, os.path.join(ledger.folder, f"side_{i}")) for i in (0, 1)]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        waiting = self.ledger.read_batch("waiting", PENDING_SCHEMA, self.ledger.last_batch(batch_id))
        tops = {r["side"]: r["top"] for r in batch.groupBy("side").agg(F.max(F.unix_micros("ts")).alias("top")).collect()}
        highs = []
        for i, side in enumerate(self.sides):
            seen = [v for v in (side.high_before(batch_id), tops.get(i)) if v is not None]
            highs.append(max(seen, default=None))
            side.record_high(batch_id, highs[i])
        reached = None if None in highs else min(highs) - self.wait
        rows = materialize(pending_segments(waiting.unionByName(batch.select(*PENDING_SCHEMA.fieldNames())), self.tolerance))
        due = F.max(F.unix_micros("ts")) + F.lit(micros(self.tolerance)) < F.lit(reached).cast("bigint")
        settled = rows.groupBy(F.struct("k", "segment").alias("group")).agg(due.alias("due")).where("due")
        same = F.struct(rows["k"], rows["segment"]) == settled["group"]
        self.ledger.write(match_segments(rows.join(settled, same, "left_semi"), self.key, self.tolerance), "output", batch_id)
        self.ledger.write(rows.join(settled, same, "left_anti").select(*PENDING_SCHEMA.fieldNames()), "waiting", batch_id)
        self.ledger.record_high(batch_id, reached)

    def flush(self) -> None:
        """End of input: settle every row that still waits."""
        waiting = self.ledger.read_batch("waiting", PENDING_SCHEMA, self.ledger.last_batch())
        self.ledger.write(match_segments(pending_segments(waiting, self.tolerance), self.key, self.tolerance), "output", FINAL_BATCH)

"""Micro-batch jobs on rows that may come late by a fixed delay, settled once no earlier row can come.

A row is late when its time is more than the delay below the largest time among rows that arrived
before it; late rows are written apart. After a batch every row still to come on time is at or past the *settled mark*, the
largest time so far minus the delay. What lies below it is final, so that results don't depend on how a stream is
cut into batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from eventide.operators.patterns import consecutive_matches
from eventide.operators.prefix import arrival_max_before, bucket_from_stats
from eventide.operators.sequence import SegmentMachine, materialize, previous_row, run_segments, segments
from eventide.streaming.keyed import LOGIN_SCHEMA, batch_high, batch_stats
from eventide.streaming.ledger import FINAL_BATCH, BatchLedger

#: A settled mark past every time: the end of the input.
END = (1 << 63) - 1


class SettledRows:
    """Shared steps: set late rows apart, keep what later rows can still change, and settle the rest."""

    def __init__(self, ledger: BatchLedger, schema: T.StructType, order: str, delay: str | int):
        self.ledger, self.schema, self.order, self.delay = ledger, schema, order, micros(delay)

    def mark_before(self, batch_id: int) -> int | None:
        high = self.ledger.high_before(batch_id)
        return None if high is None else high - self.delay

    def arrive(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """The batch's rows that came on time, and the largest time so far."""
        before = self.mark_before(batch_id)
        rows = batch.select(*self.schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        stats, us = batch_stats(rows, self.order), F.unix_micros("ts")
        bucket = bucket_from_stats(self.order, stats["lo"], stats["hi"], stats["n"])
        marked = arrival_max_before(rows, self.order, {"__m": us - F.lit(self.delay)}, bucket=bucket)
        late = F.coalesce(us < F.greatest("__m", F.lit(before).cast("bigint")), F.lit(False))
        self.ledger.write(marked.withColumn("late", late).drop("__m"), "arrived", batch_id)
        rows.unpersist()
        arrived = self.ledger.read_batch("arrived", T.StructType([*self.schema.fields, T.StructField("late", T.BooleanType())]), batch_id)
        self.ledger.write(arrived.where("late").drop("late"), "late", batch_id)
        return arrived.where("NOT late").drop("late"), batch_high(stats, self.ledger.high_before(batch_id))

    def late(self) -> DataFrame:
        """Rows that came too late to count."""
        return self.ledger.read("late", self.schema).drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh, high = self.arrive(batch, batch_id)
        if high is not None:
            self.settle(fresh, self.mark_before(batch_id), high - self.delay, batch_id)
        self.ledger.record_high(batch_id, high)

    def flush(self) -> None:
        """The end of the input settles everything."""
        self.settle(self.ledger.spark.createDataFrame([], self.schema), self.mark_before(FINAL_BATCH), END, FINAL_BATCH)

    def settle(self, fresh: DataFrame, before: int | None, mark: int, batch_id: int) -> None:
        """Add ``fresh`` rows to those kept, and report what became final between the two settled marks."""
        raise NotImplementedError


def _from(us: Column, mark: int | None) -> Column:
    return F.lit(True) if mark is None else us >= F.lit(mark)


BASKET_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
CART_SCHEMA = T.StructType([BASKET_SCHEMA["user_id"], BASKET_SCHEMA["item_id"], T.StructField("cart_ts", T.TimestampType())])


class AbandonedCarts(SettledRows):
    """Carted items that their user didn't buy within the wait, reported to ``output`` once no purchase can come."""

    def __init__(self, ledger: BatchLedger, wait: str | int = "1 hour", delay: str | int = "1 hour"):
        super().__init__(ledger, BASKET_SCHEMA, "line_no", delay)
        self.wait = micros(wait)
        self.kept = T.StructType([f for f in BASKET_SCHEMA if f.name != "line_no"])

    def settle(self, fresh: DataFrame, before: int | None, mark: int, batch_id: int) -> None:
        earlier = self.ledger.read_batch("kept", self.kept, self.ledger.last_batch(batch_id))
        us, keys = F.unix_micros("ts"), ["user_id", "item_id"]
        rows = earlier.unionByName(fresh.where("behavior IN ('cart', 'buy')").drop("line_no")).distinct()
        # Purchases are spread by time too; a cart line looks into its own stretch of time and the next.
        stretch = F.floor(us / self.wait)
        buys = rows.where("behavior = 'buy'").select(*keys, us.alias("bought"), stretch.alias("stretch"))
        carts = rows.where("behavior = 'cart'").withColumn("us", us)
        found = carts.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).join(buys, [*keys, "stretch"])
        settled = found.where((F.col("bought") >= F.col("us")) & (F.col("bought") <= F.col("us") + self.wait)).select(*keys, "us").distinct()
        waiting = carts.join(settled, [*keys, "us"], "left_anti").drop("us")
        still = waiting.unionByName(rows.where("behavior = 'buy'"))
        self.ledger.write(still, "waiting", batch_id)
        still = self.ledger.read_batch("waiting", self.kept, batch_id)
        final = us < F.lit(mark - self.wait)
        self.ledger.write(still.where(final & (F.col("behavior") == "cart")).select(*keys, F.col("ts").alias("cart_ts")), "output", batch_id)
        self.ledger.write(still.where(~final), "kept", batch_id)


LOCK_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("locked_us", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("refused", T.LongType()),
        T.StructField("refused_successes", T.LongType()),
    ]
)


class LockChain(SegmentMachine):
    """Of a user's runs of failures in time order, those that begin after the lock before them has ended."""

    def __init__(self, lock: int):
        self.lock, self.until = lock, None

    def step(self, row) -> list[tuple]:
        if self.until is not None and row.first_us < self.until:
            return []
        self.until = row.us + self.lock
        return [(row.user_id, row.us, row.seq, row.refused, row.refused_successes)]


class AccountLockouts(SettledRows):
    """Accounts locked after three quick failures, with what each lock turned away, reported to ``output`` once it has ended.

    Only rows that end such a run of failures pass through Python. Kept between batches are rows that aren't final,
    those close enough to the mark to begin a run, and locks that haven't ended.
    """

    def __init__(self, ledger: BatchLedger, limit: str | int = "5 seconds", lock: str | int = "15 minutes", delay: str | int = "5 seconds"):
        super().__init__(ledger, LOGIN_SCHEMA, "seq", delay)
        self.limit, self.lock = micros(limit), micros(lock)

    def locks(self, final: DataFrame, before: int | None, held: DataFrame) -> DataFrame:
        """Locks in force since ``before``: those ``held`` already and those that ``final`` rows bring about."""
        runs = consecutive_matches(final, ["user_id"], F.col("event_type") == "fail", 3, self.limit, ["event_type"])
        ends = runs.select(
            "user_id", F.col("next2.ts").alias("ts"), F.col("next2.seq").alias("seq"), F.unix_micros("ts").alias("first_us"),
            F.lit(0).cast("bigint").alias("refused"), F.lit(0).cast("bigint").alias("refused_successes"),
        ).where(_from(F.unix_micros("ts"), before))
        going_on = held.select("user_id", F.timestamp_micros("locked_us").alias("ts"), "seq", F.lit(END).alias("first_us"), "refused", "refused_successes")
        tries = materialize(ends.unionByName(going_on).withColumn("us", F.unix_micros("ts")))
        free = F.col("before").isNull() | (F.col("first_us") >= F.unix_micros("before.ts") + self.lock)
        chains = segments(materialize(previous_row(tries, ["user_id"], [], name="before")), ["user_id"], free)
        length = self.lock
        return run_segments(chains.drop("before", "ts"), ["user_id"], "segment", ["us", "seq"], lambda _: LockChain(length), LOCK_SCHEMA)

    def settle(self, fresh: DataFrame, before: int | None, mark: int, batch_id: int) -> None:
        last, us = self.ledger.last_batch(batch_id), F.unix_micros("ts")
        self.ledger.write(self.ledger.read_batch("kept", LOGIN_SCHEMA, last).unionByName(fresh), "rows", batch_id)
        rows = self.ledger.read_batch("rows", LOGIN_SCHEMA, batch_id)
        final = rows.where(us < F.lit(mark))
        self.ledger.write(self.locks(final, before, self.ledger.read_batch("held", LOCK_SCHEMA, last)), "locks", batch_id)
        locks = self.ledger.read_batch("locks", LOCK_SCHEMA, batch_id)

        # A lock touches two stretches of its own length, so that a busy user's rows are spread by time.
        stretch = F.floor(F.col("locked_us") / self.lock)
        spans = locks.select("user_id", "locked_us", F.col("seq").alias("lock_seq"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        tried = final.where(_from(us, before)).select("user_id", "seq", "event_type", us.alias("us"), F.floor(us / self.lock).alias("stretch"))
        after = F.struct("us", "seq") > F.struct(F.col("locked_us").alias("us"), F.col("lock_seq").alias("seq"))
        refused = tried.join(spans, ["user_id", "stretch"]).where(after & (F.col("us") < F.col("locked_us") + self.lock))
        counts = refused.select("user_id", "locked_us", F.col("lock_seq").alias("seq"), F.lit(1).cast("bigint").alias("refused"), (F.col("event_type") == "success").cast("bigint").alias("refused_successes"))
        totals = locks.unionByName(counts).groupBy("user_id", "locked_us", "seq").agg(F.sum("refused").alias("refused"), F.sum("refused_successes").alias("refused_successes"))
        self.ledger.write(totals, "totals", batch_id)
        totals, ended = self.ledger.read_batch("totals", LOCK_SCHEMA, batch_id), F.col("locked_us") < F.lit(mark - self.lock)
        self.ledger.write(totals.where(ended), "output", batch_id)
        self.ledger.write(totals.where(~ended), "held", batch_id)
        self.ledger.write(rows.where(us >= F.lit(mark - self.limit)), "kept", batch_id)

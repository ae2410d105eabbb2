"""Keyed pattern and timer jobs on a stream, with rows behind event time dropped.

Event time allows no delay: a row is late, and dropped, when its time is below
the largest time among rows that arrived before it.  Kept rows therefore come
in non-decreasing time, so a micro-batch needs from earlier batches only the
kept rows within the pattern's horizon of the previous high-water mark, or the
small per-key state they left.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from eventide.operators.patterns import consecutive_matches
from pyspark import StorageLevel

from eventide.operators.prefix import arrival_max_before, bucket_from_stats
from eventide.operators.sequence import within
from eventide.streaming.ledger import FINAL_BATCH, BatchLedger


def drop_late(rows: DataFrame, order: str, m_prev: int | None, ts: str = "ts", stats=None) -> DataFrame:
    """Rows not behind the largest earlier event time (seeded with ``m_prev`` micros)."""
    bucket = None if stats is None else bucket_from_stats(order, stats["lo"], stats["hi"], stats["n"])
    marked = arrival_max_before(rows, order, {"__m": F.unix_micros(F.col(ts))}, bucket=bucket)
    m = F.greatest(F.col("__m"), F.lit(m_prev).cast("bigint"))
    return marked.where(m.isNull() | (F.unix_micros(F.col(ts)) >= m)).drop("__m")


def batch_stats(rows: DataFrame, order: str, ts: str = "ts"):
    """Min, max and count of the order column and the largest event time, in one aggregate."""
    return rows.agg(
        F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n"),
        F.max(F.unix_micros(F.col(ts))).alias("top"),
    ).first()


def batch_high(stats, m_prev: int | None) -> int | None:
    return max([v for v in (m_prev, stats["top"]) if v is not None], default=None)


class _KeptRows:
    """Shared steps: drop late rows; keep those within the horizon for the next batch, which reads nothing older."""

    def __init__(self, ledger: BatchLedger, schema: T.StructType, horizon: str | int, order: str = "seq"):
        self.ledger, self.schema, self.h, self.order = ledger, schema, micros(horizon), order
        self.kept_schema = T.StructType([*schema.fields, T.StructField("__new", T.BooleanType())])

    def recent(self, batch_id: int | None, high: int | None) -> DataFrame:
        """Rows kept after a batch that lie within the horizon of its event time."""
        rows = self.ledger.read_batch("kept", self.kept_schema, batch_id).withColumn("__new", F.lit(False))
        return rows if high is None else rows.where(F.unix_micros(F.col("ts")) >= F.lit(high - self.h))

    def keep(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None, int | None]:
        m_prev = self.ledger.high_before(batch_id)
        rows = batch.select(*self.schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        stats = batch_stats(rows, self.order)
        fresh = drop_late(rows, self.order, m_prev, stats=stats).withColumn("__new", F.lit(True))
        self.ledger.write(self.recent(self.ledger.last_batch(batch_id), m_prev).unionByName(fresh), "kept", batch_id)
        rows.unpersist()
        return self.ledger.read_batch("kept", self.kept_schema, batch_id), m_prev, batch_high(stats, m_prev)


LOGIN_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


class LoginFailures(_KeptRows):
    """Three adjacent failures of a user under the horizon, emitted when the third arrives."""

    def __init__(self, ledger: BatchLedger, within_: str | int = "5 seconds"):
        super().__init__(ledger, LOGIN_SCHEMA, within_)
        self.within = within_

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recent, _, high = self.keep(batch, batch_id)
        m = consecutive_matches(recent, ["user_id"], F.col("event_type") == F.lit("fail"), 3, self.within, ["ip", "event_type", "__new"])
        out = m.where(F.col("next2.__new")).select(
            "user_id",
            F.col("seq").alias("first_seq"),
            F.col("ts").alias("first_ts"),
            F.col("next2.ts").alias("last_ts"),
            F.col("ip").alias("ip1"),
            F.col("next1.ip").alias("ip2"),
            F.col("next2.ip").alias("ip3"),
        )
        self.ledger.write(out, "output", batch_id)
        self.ledger.record_high(batch_id, high)


ORDER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


class OrderTimeouts(_KeptRows):
    """Each create settled once: paid or discarded when its next row arrives, timeout once event time passes the limit."""

    def __init__(self, ledger: BatchLedger, limit: str | int = "5 seconds"):
        super().__init__(ledger, ORDER_SCHEMA, limit)
        self.limit = limit

    def _classified(self, recent: DataFrame) -> DataFrame:
        from eventide.operators.sequence import next_rows_within

        nxt = next_rows_within(recent, ["order_id"], ["event_type", "__new"], 1, self.limit)
        soon = F.col("next1").isNotNull() & within(F.col("next1.ts"), F.col("ts"), self.limit)
        deadline = F.unix_micros(F.col("ts")) + F.lit(self.h)
        return (
            nxt.where(F.col("event_type") == F.lit("create"))
            .withColumn("__soon", soon)
            .withColumn("__deadline", deadline)
            .withColumn(
                "status",
                F.when(soon & (F.col("next1.event_type") == F.lit("pay")), F.lit("paid")).when(~soon, F.lit("timeout")),
            )
            .withColumn("event_ts", F.when(soon, F.col("next1.ts")).otherwise(F.timestamp_micros(deadline)))
        )

    def _write(self, out: DataFrame, batch_id: int) -> None:
        cols = ["order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "status", "event_ts"]
        self.ledger.write(out.where(F.col("status") == "paid").select(*cols), "paid", batch_id)
        self.ledger.write(out.where(F.col("status") == "timeout").select(*cols), "timeouts", batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recent, m_prev, high = self.keep(batch, batch_id)
        c = self._classified(recent)
        fresh = F.lit(True) if m_prev is None else (F.lit(m_prev) < F.col("__deadline"))
        settled_now = (F.col("__soon") & F.col("next1.__new")) | (
            ~F.col("__soon") & (F.lit(high).cast("bigint") >= F.col("__deadline")) & fresh
        )
        self._write(c.where(settled_now & F.col("status").isNotNull()), batch_id)
        self.ledger.record_high(batch_id, high)

    def flush(self) -> None:
        """End of input: every create still open times out."""
        high = self.ledger.high_before(FINAL_BATCH)
        if high is None:
            return
        c = self._classified(self.recent(self.ledger.last_batch(), high))
        self._write(c.where(~F.col("__soon") & (F.col("__deadline") > F.lit(high))), FINAL_BATCH)


READING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("temp", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("last_temp", T.DoubleType()),
        T.StructField("timer_us", T.LongType()),
        T.StructField("armer", T.LongType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("alert_us", T.LongType()), T.StructField("armed_seq", T.LongType())]
)
_STEP_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("temp", T.DoubleType()),
    ]
)


class RisingTemperature:
    """Rising-temperature timers per sensor, state carried between micro-batches.

    State per sensor: the last kept reading's temperature and a pending timer.
    A timer fires once event time has passed it (rows at its own time come first).
    """

    def __init__(self, ledger: BatchLedger, duration: str | int = "1 second"):
        self.ledger, self.d = ledger, micros(duration)

    def _previous_state(self, batch_id: int) -> DataFrame:
        return self.ledger.read_batch("state", STATE_SCHEMA, self.ledger.last_batch(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        m_prev = self.ledger.high_before(batch_id)
        rows = batch.select(*READING_SCHEMA.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        stats = batch_stats(rows, "seq")
        high = batch_high(stats, m_prev)
        kept = drop_late(rows, "seq", m_prev, stats=stats).where(F.col("temp").isNotNull())
        prev = self._previous_state(batch_id)
        d = self.d
        fire_before = high

        steps = kept.select("sensor_id", "seq", F.unix_micros("ts").alias("ts_us"), "temp").join(
            prev.select("sensor_id", F.col("last_temp").alias("p_temp"), F.col("timer_us").alias("p_timer"), F.col("armer").alias("p_armer")),
            "sensor_id",
            "left",
        )

        def run(batches):
            out = []
            cur = None
            state = None

            def close(key, st):
                last_temp, timer, armer = st
                res = []
                if timer is not None and fire_before is not None and timer < fire_before:
                    res.append(("alert", key, timer, armer, None))
                    timer = armer = None
                res.append(("state", key, timer, armer, last_temp))
                return res

            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    if r.sensor_id != cur:
                        if cur is not None:
                            out.extend(close(cur, state))
                        cur = r.sensor_id
                        timer = None if pd.isna(r.p_timer) else int(r.p_timer)
                        armer = None if pd.isna(r.p_armer) else int(r.p_armer)
                        state = (None if pd.isna(r.p_temp) else r.p_temp, timer, armer)
                    last_temp, timer, armer = state
                    if timer is not None and r.ts_us > timer:
                        out.append(("alert", cur, timer, armer, None))
                        timer = armer = None
                    if last_temp is not None:
                        if r.temp >= last_temp:
                            if timer is None:
                                timer, armer = r.ts_us + d, r.seq
                        else:
                            timer = armer = None
                    state = (r.temp, timer, armer)
                if out:
                    yield pd.DataFrame(out, columns=_STEP_SCHEMA.fieldNames())
                    out = []
            if cur is not None:
                out.extend(close(cur, state))
            if out:
                yield pd.DataFrame(out, columns=_STEP_SCHEMA.fieldNames())

        stepped = (
            steps.repartition("sensor_id").sortWithinPartitions("sensor_id", "ts_us", "seq").mapInPandas(run, _STEP_SCHEMA)
        )
        self.ledger.write(stepped, "steps", batch_id)
        stepped = self.ledger.read_batch("steps", _STEP_SCHEMA, batch_id)
        untouched = prev.join(stepped.select("sensor_id").distinct(), "sensor_id", "left_anti")
        due = F.col("timer_us").isNotNull() & (F.lit(high).cast("bigint") > F.col("timer_us"))
        alerts = stepped.where(F.col("kind") == "alert").select("sensor_id", F.col("a").alias("alert_us"), F.col("b").alias("armed_seq"))
        alerts = alerts.unionByName(untouched.where(due).select("sensor_id", F.col("timer_us").alias("alert_us"), F.col("armer").alias("armed_seq")))
        state = stepped.where(F.col("kind") == "state").select(
            "sensor_id", F.col("temp").alias("last_temp"), F.col("a").alias("timer_us"), F.col("b").alias("armer")
        )
        state = state.unionByName(
            untouched.select(
                "sensor_id",
                "last_temp",
                F.when(due, None).otherwise(F.col("timer_us")).alias("timer_us"),
                F.when(due, None).otherwise(F.col("armer")).alias("armer"),
            )
        )
        self.ledger.write(alerts, "output", batch_id)
        self.ledger.write(state, "state", batch_id)
        self.ledger.record_high(batch_id, high)
        rows.unpersist()

    def flush(self) -> None:
        """End of input reaches every pending timer."""
        last = self._previous_state(FINAL_BATCH)
        alerts = last.where(F.col("timer_us").isNotNull()).select(
            "sensor_id", F.col("timer_us").alias("alert_us"), F.col("armer").alias("armed_seq")
        )
        self.ledger.write(alerts, "output", FINAL_BATCH)

"""Timer-driven per-key state machines, each run over independent segments.

Every machine here has timers of one fixed length, so a gap between a key's
consecutive rows longer than that length means every timer has fired and the
state is empty again.  Segments are cut at such gaps (and at other resets), and
:func:`eventide.operators.sequence.run_segments` runs each segment's machine
in its own task.  Times inside machines are integer microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import micros
from eventide.operators.sequence import SegmentMachine, gap_starts, materialize, previous_row, run_segments, segments


class _RisingMachine(SegmentMachine):
    """A reading at or above the previous one arms a timer if none is set; a drop cancels it."""

    def __init__(self, key, duration_us: int):
        self.key, self.d = key, duration_us
        self.timer = None
        self.armer = None

    def step(self, r):
        out = []
        if self.timer is not None and r.ts_us > self.timer:
            out.append((self.key, self.timer, self.armer))
            self.timer = None
        if r.kind == 1 and self.timer is None:
            self.timer, self.armer = r.ts_us + self.d, r.seq
        elif r.kind == -1:
            self.timer = None
        return out

    def finish(self):
        return [(self.key, self.timer, self.armer)] if self.timer is not None else []


def rising_alerts(readings: DataFrame, duration: str | int = "1 second", key: str = "sensor_id", value: str = "temp") -> DataFrame:
    """Alerts when a key's value has not dropped for ``duration`` after it started rising.

    Rows with a NULL value are skipped.  A row at or above the previous row's
    value (flat counts) arms a timer at ``ts + duration`` unless one is set; a
    drop cancels it; a key's first row never arms; at equal times rows come
    before the timer.  Segments start at a key's first row, after a gap longer
    than ``duration`` and after a drop.  Output: key, alert_ts, armed_seq.
    """
    d = micros(duration)
    rows = readings.where(F.col(value).isNotNull()).select(F.col(key).alias("k"), "seq", "ts", F.col(value).alias("v"))
    rows = previous_row(rows, ["k"], ["v"], name="__p")
    kind = F.when(F.col("__p").isNull(), 0).when(F.col("v") >= F.col("__p.v"), 1).otherwise(-1)
    rows = materialize(rows.withColumn("kind", kind).drop("__p"))
    rows = materialize(previous_row(rows, ["k"], ["kind"], name="__p"))
    starts = gap_starts("__p", d) | (F.col("__p.kind") == -1)
    rows = segments(rows, ["k"], starts).select("k", "seq", F.unix_micros("ts").alias("ts_us"), "kind", "segment")
    schema = T.StructType(
        [T.StructField("k", T.StringType()), T.StructField("alert_us", T.LongType()), T.StructField("armed_seq", T.LongType())]
    )
    out = run_segments(rows, ["k"], "segment", ["ts_us", "seq"], lambda first: _RisingMachine(first.k, d), schema)
    return out.select(F.col("k").alias(key), F.timestamp_micros("alert_us").alias("alert_ts"), "armed_seq")


class _BurstMachine(SegmentMachine):
    """Non-success rows open an episode with a deadline; success ends it; the deadline alerts on > min rows."""

    def __init__(self, key, horizon_us: int, min_count: int, reset: str):
        self.key, self.h, self.min, self.reset = key, horizon_us, min_count, reset
        self.deadline = None
        self.first = None
        self.n = 0

    def _fire(self):
        out = [(self.key, self.deadline, self.first, self.n)] if self.n > self.min else []
        self.deadline, self.n = None, 0
        return out

    def step(self, r):
        out = []
        if self.deadline is not None and r.ts_us > self.deadline:
            out = self._fire()
        if r.event_type == self.reset:
            self.deadline, self.n = None, 0
        else:
            if self.deadline is None:
                self.deadline, self.first = r.ts_us + self.h, r.ts_us
            self.n += 1
        return out

    def finish(self):
        return self._fire() if self.deadline is not None else []


def failure_bursts(
    events: DataFrame, key: str = "user_id", reset: str = "success", horizon: str | int = "5 seconds", min_count: int = 2
) -> DataFrame:
    """Alert when more than ``min_count`` non-``reset`` rows pile up in the ``horizon`` after a first one.

    Segments start at a key's first row, after a gap longer than the horizon, and
    after a ``reset`` row, which empties the state.  Output: key, alert_ts,
    first_ts, n_events.
    """
    h = micros(horizon)
    rows = events.select(F.col(key).alias("k"), "seq", "ts", "event_type")
    rows = materialize(previous_row(rows, ["k"], ["event_type"], name="__p"))
    starts = gap_starts("__p", h) | (F.col("__p.event_type") == F.lit(reset))
    rows = segments(rows, ["k"], starts).select("k", "seq", F.unix_micros("ts").alias("ts_us"), "event_type", "segment")
    schema = T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("alert_us", T.LongType()),
            T.StructField("first_us", T.LongType()),
            T.StructField("n_events", T.LongType()),
        ]
    )
    out = run_segments(rows, ["k"], "segment", ["ts_us", "seq"], lambda first: _BurstMachine(first.k, h, min_count, reset), schema)
    return out.select(
        F.col("k").alias(key),
        F.timestamp_micros("alert_us").alias("alert_ts"),
        F.timestamp_micros("first_us").alias("first_ts"),
        "n_events",
    )


class _OrderStatusMachine(SegmentMachine):
    """create on empty state waits for a deadline; any other row is paid at once and replaces the state."""

    EMPTY, CREATED, REPLACED, STUCK = range(4)

    def __init__(self, key, timeout_us: int, start: str):
        self.key, self.t, self.start = key, timeout_us, start
        self.state, self.deadline, self.create_seq = self.EMPTY, None, None

    def step(self, r):
        out = []
        if self.state in (self.CREATED, self.REPLACED) and r.ts_us > self.deadline:
            if self.state == self.CREATED:
                out.append((self.key, "unpaid", self.create_seq, self.deadline, self.create_us))
            self.state = self.EMPTY
        if r.event_type == self.start:
            if self.state == self.EMPTY:
                self.state, self.deadline, self.create_seq, self.create_us = self.CREATED, r.ts_us + self.t, r.seq, r.ts_us
        else:
            out.append((self.key, "paid", r.seq, r.ts_us, r.ts_us))
            if self.state in (self.CREATED, self.REPLACED):
                self.state = self.REPLACED
            else:
                self.state = self.STUCK
                out.append((self.key, "stuck", r.seq, r.ts_us, r.ts_us))
        return out

    def finish(self):
        if self.state == self.CREATED:
            return [(self.key, "unpaid", self.create_seq, self.deadline, self.create_us)]
        return []


def order_status(events: DataFrame, key: str = "order_id", start: str = "create", timeout: str | int = "5 seconds") -> DataFrame:
    """Paid as soon as any non-``start`` row arrives; unpaid when ``timeout`` passes after a stored ``start``.

    A ``start`` row is stored only on empty state and sets a deadline; the
    deadline reports unpaid if the state still holds it, then empties the state.
    A non-``start`` row arriving on empty state stays for good, after which no
    ``start`` is stored again: segments assume an empty start, and unpaid reports
    after a key's first such row are removed afterwards.
    Output: key, status, seq, event_ts.
    """
    t = micros(timeout)
    rows = events.select(F.col(key).alias("k"), "seq", "ts", "event_type")
    rows = materialize(previous_row(rows, ["k"], [], name="__p"))
    rows = segments(rows, ["k"], gap_starts("__p", t)).select(
        "k", "seq", F.unix_micros("ts").alias("ts_us"), "event_type", "segment"
    )
    schema = T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("event_us", T.LongType()),
            T.StructField("order_us", T.LongType()),
        ]
    )
    out = materialize(
        run_segments(rows, ["k"], "segment", ["ts_us", "seq"], lambda first: _OrderStatusMachine(first.k, t, start), schema)
    )
    stuck = out.where(F.col("status") == "stuck").groupBy("k").agg(F.min(F.struct("order_us", "seq")).alias("__stuck"))
    reports = out.where(F.col("status") != "stuck")
    reports = reports.join(stuck, "k", "left").where(
        (F.col("status") == "paid") | F.col("__stuck").isNull() | (F.struct("order_us", "seq") < F.col("__stuck"))
    )
    return reports.select(F.col("k").alias(key), "status", "seq", F.timestamp_micros("event_us").alias("event_ts"))


class _ReconcileMachine(SegmentMachine):
    """One pending row per side; an arrival matches the other side's pending row or replaces its own."""

    def __init__(self, key, tol_us: int):
        self.key, self.tol = key, tol_us
        self.pending = {0: None, 1: None}

    def _unmatched(self, side, row):
        if side == 0:
            return (self.key, "left_only", row[0], row[1], None, None, None)
        return (self.key, "right_only", None, None, row[0], row[1], row[2])

    def step(self, r):
        out = []
        for side in (0, 1):
            p = self.pending[side]
            if p is not None and r.ts_us > p[1] + self.tol:
                out.append(self._unmatched(side, p))
                self.pending[side] = None
        me, other = r.side, 1 - r.side
        row = (r.seq, r.ts_us, r.channel)
        if self.pending[other] is not None:
            left, right = (row, self.pending[other]) if me == 0 else (self.pending[other], row)
            out.append((self.key, "matched", left[0], left[1], right[0], right[1], right[2]))
            self.pending[other] = None
        else:
            if self.pending[me] is not None:
                out.append(self._unmatched(me, self.pending[me]))
            self.pending[me] = row
        return out

    def finish(self):
        return [self._unmatched(s, p) for s, p in self.pending.items() if p is not None]


def reconcile(left: DataFrame, right: DataFrame, key: str = "order_id", tolerance: str | int = "5 seconds") -> DataFrame:
    """One-to-one matching of two event sides per key within ``tolerance``.

    ``left`` has (key, seq, ts); ``right`` has (key, seq, ts, channel).  Rows go in
    (ts, side, seq) order, left before right at equal times.  Every input row
    appears in exactly one output row with status matched, left_only or right_only.
    """
    both = left.select(F.col(key).alias("k"), "seq", "ts", F.lit(0).alias("side"), F.lit(None).cast("string").alias("channel")).unionByName(
        right.select(F.col(key).alias("k"), "seq", "ts", F.lit(1).alias("side"), "channel")
    )
    return match_segments(pending_segments(both, tolerance), key, tolerance)


def pending_segments(both: DataFrame, tolerance: str | int) -> DataFrame:
    """Rows (k, seq, ts, side, channel) of both sides with their ``segment``: no row of another one can match them."""
    both = materialize(previous_row(both, ["k"], [], ts="ts", seq="seq", name="__p"))
    return segments(both, ["k"], gap_starts("__p", tolerance)).select("k", "seq", "ts", "side", "channel", "segment")


def match_segments(both: DataFrame, key: str, tolerance: str | int) -> DataFrame:
    """Match the rows of :func:`pending_segments` within each segment."""
    tol = micros(tolerance)
    both = both.select("k", "seq", F.unix_micros("ts").alias("ts_us"), "side", "channel", "segment")
    schema = T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("pay_seq", T.LongType()),
            T.StructField("pay_us", T.LongType()),
            T.StructField("receipt_seq", T.LongType()),
            T.StructField("receipt_us", T.LongType()),
            T.StructField("channel", T.StringType()),
        ]
    )
    out = run_segments(both, ["k"], "segment", ["ts_us", "side", "seq"], lambda first: _ReconcileMachine(first.k, tol), schema)
    return out.select(
        F.col("k").alias(key),
        "status",
        "pay_seq",
        F.timestamp_micros("pay_us").alias("pay_ts"),
        "receipt_seq",
        F.timestamp_micros("receipt_us").alias("receipt_ts"),
        "channel",
    )

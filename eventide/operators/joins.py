"""Joins on time: interval and window joins, as-of lookups against a small control stream, gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_index, micros
from eventide.operators.prefix import prefix_aggregate

# Control tables at or below this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``F.broadcast(df)`` when a count proves it small, otherwise ``df`` unchanged."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df) if small else df), small


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lower: str | int,
    upper: str | int,
    *,
    left_ts: str = "ts",
    right_ts: str = "ts",
    bucket: str | int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``left.ts + lower <= right.ts <= left.ts + upper``, both ends inclusive.

    A time-bucket number joins the keys, so a hot key is split across buckets and
    no key's rows meet all of the other side's: each right row is copied into every
    bucket its admissible left rows can fall in (at most span/bucket + 2 copies).
    Columns of ``left`` and ``right`` must already be distinct apart from ``keys``.
    """
    lo, hi = micros(lower), micros(upper)
    span = hi - lo
    b_us = micros(bucket) if bucket is not None else max(span, 1)
    # left row at t belongs to bucket floor(t / b); a right row at r matches left rows with t in [r - hi, r - lo].
    lus = F.unix_micros(F.col(left_ts))
    rus = F.unix_micros(F.col(right_ts))
    l = left.withColumn("__b", ((lus - F.pmod(lus, F.lit(b_us))) / F.lit(b_us)).cast("bigint"))
    first = rus - F.lit(hi)
    last = rus - F.lit(lo)
    fb = ((first - F.pmod(first, F.lit(b_us))) / F.lit(b_us)).cast("bigint")
    lb = ((last - F.pmod(last, F.lit(b_us))) / F.lit(b_us)).cast("bigint")
    r = right.withColumn("__b", F.explode(F.sequence(fb, lb)))
    cond = [l[k] == r[k] for k in keys] + [l["__b"] == r["__b"]]
    joined = l.join(r, on=cond, how="inner").where(
        (F.unix_micros(l[left_ts]) + F.lit(lo) <= F.unix_micros(r[right_ts]))
        & (F.unix_micros(r[right_ts]) <= F.unix_micros(l[left_ts]) + F.lit(hi))
    )
    return joined.select(*[l[k].alias(k) for k in keys], *[l[c] for c in left.columns if c not in keys],
                         *[r[c] for c in right.columns if c not in keys])


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], size: str | int, *, ts: str = "ts") -> DataFrame:
    """All pairs with equal keys whose times fall in the same tumbling window of ``size``.

    The window start is part of the equi-join key, so a hot key is split by window.
    """
    step = micros(size)

    def with_window(df):
        us = F.unix_micros(F.col(ts))
        return df.withColumn("window_start", F.timestamp_micros(us - F.pmod(us, F.lit(step))))

    l, r = with_window(left), with_window(right)
    joined = l.join(r, on=[*keys, "window_start"], how="inner")
    return joined.withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(step)))


def asof_level_ranges(controls: DataFrame, *, ts: str = "ts", value: str = "level") -> DataFrame:
    """Validity ranges [start, end) of a small, keyless control stream; the last range has end NULL."""
    w = Window.orderBy(F.col(ts))
    return controls.select(F.col(ts).alias("start"), F.lead(F.col(ts)).over(w).alias("end"), F.col(value).alias(value))


def asof_match(
    rows: DataFrame,
    controls: DataFrame,
    want: Column,
    *,
    ts: str = "ts",
    value: str = "level",
    bucket: str | int = "1 hour",
) -> DataFrame:
    """Rows whose latest control at or before their time satisfies ``want`` (a condition on ``value``).

    The controls become validity ranges.  Wanted ranges with an end are exploded
    to time buckets and joined on the bucket number (each row meets at most one
    range); the open-ended last range is one row read from the small control
    table and tested as a plain comparison, so the rows are scanned once.  The
    range side is broadcast only when a count proves it small.
    """
    ranges = asof_level_ranges(controls, ts="ts", value=value).where(want)
    b_us = micros(bucket)
    bounded = ranges.where(F.col("end").isNotNull()).withColumn(
        "__b",
        F.explode(F.sequence(bucket_index(F.col("start"), b_us), bucket_index(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"), b_us))),
    )
    tail = ranges.where(F.col("end").isNull()).select(F.unix_micros("start").alias("start_us")).first()
    bounded_side, _ = broadcast_if_small(bounded.select("__b", F.col("start").alias("__start"), F.col("end").alias("__end")))
    rows_b = rows.withColumn("__b", bucket_index(F.col(ts), b_us))
    cond = (rows_b["__b"] == bounded_side["__b"]) & (F.col(ts) >= F.col("__start")) & (F.col(ts) < F.col("__end"))
    matched = rows_b.join(bounded_side, cond, how="left")
    keep = F.col("__start").isNotNull()
    if tail is not None:
        keep = keep | (F.unix_micros(F.col(ts)) >= F.lit(tail["start_us"]))
    return matched.where(keep).select(*[rows_b[c] for c in rows.columns])


def gate(
    rows: DataFrame,
    switches: DataFrame,
    keys: Sequence[str],
    *,
    ts: str = "ts",
    seq: str = "seq",
    duration_ms: str = "duration_ms",
    bucket: str | int = "1 hour",
) -> DataFrame:
    """Rows that arrive while their key's gate is open.

    A switch at ``c`` with duration ``d`` opens the gate at ``c`` and closes it at
    ``c + d``; any closing closes the gate, and switches do not extend each other.
    At equal times openings come first, then rows, then closings.  A row passes
    when the key's latest open/close event before it is an opening.  This is an
    as-of lookup over the merged event sequence, computed per time bucket with a
    carry from earlier buckets.
    """
    sw = switches.where(F.col(duration_ms).isNotNull())
    opens = sw.select(*keys, F.col(ts).alias("__t"), F.lit(0).alias("__kind"), F.col(seq).alias("__s"))
    closes = sw.select(
        *keys,
        F.timestamp_micros(F.unix_micros(F.col(ts)) + F.col(duration_ms) * 1000).alias("__t"),
        F.lit(2).alias("__kind"),
        F.col(seq).alias("__s"),
    )
    data_cols = rows.columns
    data = rows.select(*keys, F.col(ts).alias("__t"), F.lit(1).alias("__kind"), F.col(seq).alias("__s"),
                       F.struct(*[F.col(c) for c in data_cols]).alias("__row"))
    empty_row = F.lit(None).cast(data.schema["__row"].dataType)
    events = (
        opens.withColumn("__row", empty_row)
        .unionByName(closes.withColumn("__row", empty_row))
        .unionByName(data)
    )
    marker = F.when(F.col("__kind") != 1, F.struct("__t", "__kind", "__s"))
    last = prefix_aggregate(
        events,
        ["__t", "__kind", "__s"],
        {"__last": (marker, "max")},
        keys=keys,
        bucket=bucket_index(F.col("__t"), bucket),
        inclusive=False,
    )
    passing = last.where((F.col("__kind") == 1) & (F.col("__last.__kind") == 0))
    return passing.select("__row.*")

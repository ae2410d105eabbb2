"""Per-key sequences in (ts, seq) order, without gathering a key's history in one task.

* :func:`previous_row` gives every row the key's previous row, computed in
  time buckets with a per-bucket carry (see :mod:`eventide.operators.prefix`).
* :func:`next_rows_within` gives every row the key's next rows that fall within
  a horizon, using time buckets that overlap by the horizon.
* :func:`segments` cuts a key's sequence where its state provably resets (for
  example a gap longer than every timer), and :func:`run_segments` runs a small
  state machine over each segment in its own task, streaming through rows sorted
  inside the partition.  A hot key is spread over as many tasks as it has
  segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import bucket_index, micros
from eventide.operators.prefix import prefix_aggregate

DEFAULT_BUCKET = "1 hour"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    A prefix pass reads its input twice (the scan and the bucket totals); chaining
    passes without a cut would recompute every earlier pass on each read.
    """
    from eventide.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    *,
    ts: str = "ts",
    seq: str = "seq",
    name: str = "prev",
    bucket: str | int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``name``: struct(ts, seq, *cols) of the key's previous row in (ts, seq) order, NULL for the first."""
    marker = F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), *[F.col(c) for c in cols])
    return prefix_aggregate(
        df, [ts, seq], {name: (marker, "max")}, keys=keys, bucket=bucket_index(F.col(ts), bucket), inclusive=False
    )


def segments(
    df: DataFrame,
    keys: Sequence[str],
    starts: Column,
    *,
    ts: str = "ts",
    seq: str = "seq",
    name: str = "segment",
    bucket: str | int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``name``: struct(ts_us, seq) of the segment's first row, where ``starts`` marks segment starts.

    ``starts`` must be true on every key's first row.
    """
    marker = F.when(starts, F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq")))
    out = prefix_aggregate(
        df, [ts, seq], {"__seg": (marker, "max")}, keys=keys, bucket=bucket_index(F.col(ts), bucket), inclusive=True
    )
    return out.withColumn(name, F.struct(F.unix_micros(F.col("__seg.ts")).alias("ts_us"), F.col("__seg.seq").alias("seq"))).drop("__seg")


def gap_starts(prev: str, horizon: str | int, ts: str = "ts") -> Column:
    """Segment starts at a key's first row and after a gap longer than ``horizon``."""
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"{prev}.ts"))
    return F.col(prev).isNull() | (gap > F.lit(micros(horizon)))


def next_rows_within(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    n: int,
    horizon: str | int,
    *,
    ts: str = "ts",
    seq: str = "seq",
    prefix: str = "next",
    bucket: str | int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``next1..n``: struct(ts, seq, *cols) of the key's following rows in (ts, seq) order.

    Exact for every following row whose ``ts`` is less than the row's ``ts + horizon``;
    beyond that a column may be NULL or name a later row, so callers test the time.
    Each row is also copied into the previous time bucket when it lies within
    ``horizon`` of its bucket's start, so a bucket sees every row it needs.
    """
    b_us, h_us = micros(bucket), micros(horizon)
    if h_us > b_us:
        raise ValueError("bucket must be at least as long as the horizon")
    us = F.unix_micros(F.col(ts))
    own = ((us - F.pmod(us, F.lit(b_us))) / F.lit(b_us)).cast("bigint")
    offset = F.pmod(us, F.lit(b_us))
    copies = F.when(offset < F.lit(h_us), F.array(own, own - 1)).otherwise(F.array(own))
    work = df.withColumn("__own", own).withColumn("__bucket", F.explode(copies))
    w = Window.partitionBy(*keys, "__bucket").orderBy(ts, seq)
    item = F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), *[F.col(c) for c in cols])
    for i in range(1, n + 1):
        work = work.withColumn(f"{prefix}{i}", F.lead(item, i).over(w))
    return work.where(F.col("__bucket") == F.col("__own")).drop("__bucket", "__own")


def within(later: Column, earlier: Column, horizon: str | int) -> Column:
    """``later - earlier < horizon`` on timestamps."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) < F.lit(micros(horizon))


Machine = Callable[[tuple], "SegmentMachine"]


class SegmentMachine:
    """A state machine over one segment's rows.  ``step`` and ``finish`` return output tuples."""

    def step(self, row) -> list[tuple]:
        raise NotImplementedError

    def finish(self) -> list[tuple]:
        return []


def run_segments(
    df: DataFrame,
    keys: Sequence[str],
    segment: str,
    order: Sequence[str],
    make: Callable[[object], SegmentMachine],
    schema: T.StructType,
    batch_rows: int = 8192,
) -> DataFrame:
    """Run ``make(first_row)`` machines over each (keys, segment) in ``order``.

    Segments are hash-distributed over tasks and sorted inside each partition, so
    a task streams through its segments holding one machine at a time.
    """
    flat = df.withColumn("__seg_ts", F.col(f"{segment}.ts_us")).withColumn("__seg_seq", F.col(f"{segment}.seq")).drop(segment)
    group = [*keys, "__seg_ts", "__seg_seq"]
    laid_out = flat.repartition(*[F.col(c) for c in group]).sortWithinPartitions(*group, *order)
    cols = laid_out.columns
    gidx = [cols.index(c) for c in group]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = schema.fieldNames()
        current, machine, out = None, None, []
        for pdf in batches:
            for row in pdf.itertuples(index=False, name="Row"):
                gid = tuple(row[i] for i in gidx)
                if gid != current:
                    if machine is not None:
                        out.extend(machine.finish())
                    machine, current = make(row), gid
                out.extend(machine.step(row))
            if len(out) >= batch_rows:
                yield pd.DataFrame(out, columns=names)
                out = []
        if machine is not None:
            out.extend(machine.finish())
        if out:
            yield pd.DataFrame(out, columns=names)

    return laid_out.mapInPandas(run, schema)

"""Event-sequence patterns over a key's rows in (ts, seq) order, bounded by a time horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators.sequence import next_rows_within, within


def consecutive_matches(
    df: DataFrame,
    keys: Sequence[str],
    step: Column,
    n: int,
    horizon: str | int,
    carry: Sequence[str],
) -> DataFrame:
    """Runs of ``n`` adjacent rows of a key that all satisfy ``step``, last minus first under ``horizon``.

    Matches overlap (n + 1 qualifying rows give two).  ``step`` must be written on
    the columns in ``carry``; the output holds the first row and ``next1..`` structs.
    """
    nxt = next_rows_within(df.withColumn("__ok", step), keys, [*carry, "__ok"], n - 1, horizon)
    cond = F.col("__ok")
    for i in range(1, n):
        cond = cond & F.coalesce(F.col(f"next{i}.__ok"), F.lit(False))
    cond = cond & within(F.col(f"next{n - 1}.ts"), F.col("ts"), horizon)
    return nxt.where(cond)


def followed_within(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    horizon: str | int,
    carry: Sequence[str],
) -> DataFrame:
    """Each ``start`` row classified by the key's next row.

    ``status`` is 'paid' (the next row satisfies ``end`` and comes under
    ``horizon`` later; ``event_ts`` is its time), NULL when the next row comes
    within the horizon but is anything else (the attempt is discarded), and
    'timeout' otherwise (``event_ts = ts + horizon``).
    """
    nxt = next_rows_within(df.withColumn("__end", end), keys, [*carry, "__end"], 1, horizon)
    soon = F.col("next1").isNotNull() & within(F.col("next1.ts"), F.col("ts"), horizon)
    status = F.when(soon & F.col("next1.__end"), F.lit("paid")).when(~soon, F.lit("timeout"))
    event_ts = F.when(soon, F.col("next1.ts")).otherwise(
        F.timestamp_micros(F.unix_micros(F.col("ts")) + F.lit(micros(horizon)))
    )
    return nxt.where(start).withColumn("status", status).withColumn("event_ts", event_ts).where(F.col("status").isNotNull())

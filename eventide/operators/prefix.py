"""Prefix (running) aggregates along an order, split into independent buckets.

A running maximum or count over arrival order is inherently sequential; an
unpartitioned window would run it in a single task.  Instead the order is cut
into buckets (ranges of the order column, or time buckets), each bucket is
scanned by its own task, and a small per-bucket table supplies what all earlier
buckets contribute.  The per-bucket table has one row per (key, bucket), so a hot
key is spread over many tasks and only its bucket totals meet in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bound on range buckets for a global (keyless) prefix; the carry table is
# broadcast, so its size is bounded by this number of rows.
MAX_RANGE_BUCKETS = 200_000
DEFAULT_ROWS_PER_BUCKET = 1 << 16


def range_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """Bucket number from equal-width ranges of a numeric order column.

    One small aggregate (min, max, count of the order column) sizes the ranges so
    a bucket holds about ``rows_per_bucket`` rows.
    """
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return bucket_from_stats(order_col, row["lo"], row["hi"], row["n"], rows_per_bucket)


def bucket_from_stats(order_col: str, lo, hi, n: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """Range bucket from known min, max and row count of the order column."""
    if lo is None:
        return F.lit(0).cast("bigint")
    buckets = min(MAX_RANGE_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return ((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint")


def prefix_aggregate(
    df: DataFrame,
    order: Sequence[str],
    values: dict[str, tuple[Column, str]],
    *,
    keys: Sequence[str] = (),
    bucket: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add, per row, an aggregate of ``values`` over the rows before it in ``order``.

    ``values`` maps an output name to ``(expression, how)`` with ``how`` in
    ``max``, ``min`` or ``sum``.  Rows are compared within ``keys``, where NULL is a
    key like any other.  ``bucket``
    must be non-decreasing along ``order`` within a key.  With ``inclusive`` the
    row itself is included.  NULL inputs are ignored; the result is NULL when no
    earlier row has a value (``sum`` gives 0).
    """
    b = "__bucket"
    work = df.withColumn(b, bucket)
    if keys:
        # A struct of the keys is equal to itself in the join below even where a key is NULL.
        work = work.withColumn("__keys", F.struct(*keys))
        keys = ["__keys"]
    else:
        keys = []
    for name, (expr, _) in values.items():
        work = work.withColumn(f"__v_{name}", expr)

    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    aggs = {"max": F.max, "min": F.min, "sum": F.sum}
    for name, (_, how) in values.items():
        work = work.withColumn(f"__in_{name}", aggs[how](f"__v_{name}").over(w_in))

    totals = work.groupBy(*keys, b).agg(*[aggs[how](f"__v_{name}").alias(f"__t_{name}") for name, (_, how) in values.items()])
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, b, *[aggs[how](f"__t_{name}").over(w_prev).alias(f"__c_{name}") for name, (_, how) in values.items()]
    )
    if not keys:
        # One row per bucket, at most MAX_RANGE_BUCKETS (or one per time bucket of the data's span).
        carry = F.broadcast(carry)
    out = work.join(carry, on=[*keys, b], how="left")
    combine = {"max": F.greatest, "min": F.least}
    for name, (_, how) in values.items():
        inner, prev = F.col(f"__in_{name}"), F.col(f"__c_{name}")
        if how == "sum":
            res = F.coalesce(inner, F.lit(0)) + F.coalesce(prev, F.lit(0))
        else:
            res = combine[how](inner, prev)
        out = out.withColumn(name, res)
    drop = [b, *keys] + [c for c in out.columns if c.startswith(("__v_", "__in_", "__c_"))]
    return out.drop(*drop)


def arrival_max_before(
    df: DataFrame,
    order_col: str,
    values: dict[str, Column],
    *,
    keys: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bucket: Column | None = None,
) -> DataFrame:
    """Largest value of each expression among rows with a smaller ``order_col``.

    This is the event-time high-water mark each row meets on arrival when
    ``order_col`` is the arrival order and the value is the event time.
    """
    if bucket is None:
        bucket = range_bucket(df, order_col, rows_per_bucket)
    return prefix_aggregate(
        df, [order_col], {k: (v, "max") for k, v in values.items()}, keys=keys, bucket=bucket, inclusive=False
    )

"""Extension points for user code, each on Spark's own Arrow-batched Python interfaces.

* :func:`map_rows` runs a vectorized pandas function over
  batches of rows (map, filter and flat-map in one).
* :func:`apply_to_groups` hands a pandas function whole groups, several at a
  time, streaming through rows sorted inside each partition.
* :func:`table_aggregate` runs a many-rows-in, many-rows-out group function where
  the rows lie first and then per key, when the function can be re-applied to its
  own output, as top-k can.
* :func:`register_mean_aggregate` registers a user-defined mean for SQL as a
  partial accumulator (sum, count) and a merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import math

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

PandasFn = Callable[[pd.DataFrame], pd.DataFrame]


def map_rows(df: DataFrame, fn: PandasFn, schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to batches of rows; it may change, drop or multiply rows (map, filter, flat-map)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def apply_to_groups(
    df: DataFrame, group: Sequence[str], fn: PandasFn, schema: T.StructType | str, order: Sequence[str] = ()
) -> DataFrame:
    """Call ``fn`` on pandas frames holding complete groups (one or several).

    Rows are hash-partitioned by ``group`` and sorted inside each partition; a
    group never spans two calls, and a call never holds more than one Arrow batch
    plus the group that straddles it.
    """
    laid_out = df.repartition(*[F.col(c) for c in group]).sortWithinPartitions(*group, *order)
    group = list(group)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            tail = pd.Series(True, index=pdf.index)
            for name in group:
                last = pdf[name].iloc[-1]
                tail &= pdf[name].isna() if pd.isna(last) else pdf[name] == last
            # the last group may continue in the next batch; keep it back
            done, carry = pdf[~tail], pdf[tail]
            if len(done):
                out = fn(done)
                if len(out):
                    yield out
        if carry is not None and len(carry):
            out = fn(carry)
            if len(out):
                yield out

    return laid_out.mapInPandas(run, schema)


def table_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    fn: PandasFn,
    schema: T.StructType | str,
    *,
    reapplicable: bool = False,
) -> DataFrame:
    """Apply a table aggregate ``fn`` (rows of one or more groups in, result rows out) per key.

    ``fn`` receives frames with complete groups of ``keys`` and must return rows
    with the same key columns.  A ``reapplicable`` function gives the same result on
    its own output as on the rows behind it (top-k does): it runs on every batch of
    rows before they are shuffled, so that only its results move and meet per key.
    """
    partials = map_rows(df, fn, schema) if reapplicable else df
    return apply_to_groups(partials, keys, fn, schema)


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    size: str | int,
    fn: PandasFn,
    schema: T.StructType | str,
    ts_col: str = "ts",
) -> DataFrame:
    """Run ``fn`` over every (key, tumbling window): it sees all the window's rows and its bounds.

    Frames passed to ``fn`` carry ``window_start`` and ``window_end`` columns and
    hold complete windows.  For an incremental accumulator use Spark aggregate
    expressions instead (see :func:`eventide.operators.windows.window_aggregate`).
    """
    from eventide.operators.windows import tumble

    return apply_to_groups(tumble(df, size, ts_col), [*keys, "window_start"], fn, schema, order=[ts_col])


def register_mean_aggregate(spark: SparkSession, name: str = "mean_of") -> tuple[str, str]:
    """Register a user-defined mean as two SQL aggregates: ``<name>_partial`` and ``<name>_merge``.

    ``<name>_partial(x)`` returns the accumulator [sum, count] of the non-NULL
    values it sees; ``<name>_merge(acc)`` adds accumulators.  The mean is
    ``acc[0] / acc[1]`` (NULL when the count is 0).  Splitting the aggregate lets
    a query accumulate over bounded chunks of a key first.
    """

    @pandas_udf("array<double>")
    def partial(x: pd.Series) -> list:
        vals = x.dropna()
        return [math.fsum(vals.tolist()), float(len(vals))]

    @pandas_udf("array<double>")
    def merge(acc: pd.Series) -> list:
        items = [a for a in acc.tolist() if a is not None]
        return [math.fsum(a[0] for a in items), float(sum(a[1] for a in items))]

    spark.udf.register(f"{name}_partial", partial)
    spark.udf.register(f"{name}_merge", merge)
    return f"{name}_partial", f"{name}_merge"


def register_table_function(spark: SparkSession, name: str, make: Callable[[], object], returns: str) -> str:
    """Register user code as a SQL table function that takes a table, ``name(TABLE(t) PARTITION BY ... ORDER BY ...)``.

    Every partition of the table gets an object of its own from ``make``: ``step(row)`` sees the rows in
    order and ``finish()`` comes last; both return any number of result rows (``returns`` names their columns).
    """

    @udtf(returnType=returns)
    class Partition:
        def __init__(self):
            self.user = make()

        def eval(self, row: Row):
            yield from self.user.step(row)

        def terminate(self):
            yield from self.user.finish()

    spark.udtf.register(name, Partition)
    return name

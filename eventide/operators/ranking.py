"""Top-N per group with a total order, planned as a window group limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rnk"
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them 1..n.

    ``order`` must be a total order (end it with a unique column) so results are
    deterministic.  Spark plans ``row_number() <= n`` as a per-partition group
    limit before the exchange, so only n rows per group and map task are shuffled.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k_values(df: DataFrame, keys: Sequence[str], value: str, k: int, rank_col: str = "rnk") -> DataFrame:
    """The ``k`` largest non-NULL values per key as ranks 1..k; equal values take separate ranks.

    Equal values give identical output rows, so ordering by the value alone is
    deterministic.  The map-side group limit bounds what a hot key shuffles to
    k rows per map task.
    """
    ranked = top_n(df.where(F.col(value).isNotNull()), keys, [F.col(value).desc()], k, rank_col)
    return ranked.select(*keys, value, F.col(rank_col).cast("int").alias(rank_col))

"""How rows are grouped for user code."""

from pyspark.sql import functions as F

from eventide.plans.extensions import in_parts


def test_only_busy_keys_are_split(spark):
    """Made-up keys: parts grow with the rows of a key, not with those of the table; NULL is a key like any other."""
    key = F.when(F.col("id") < 1000, "busy").when(F.col("id") >= 1200, F.concat(F.lit("k"), F.col("id") % 200))
    rows = spark.range(2200).select(F.col("id").alias("seq"), key.alias("k"))
    parts = in_parts(rows, "k", "seq", 100).groupBy("k").agg(F.count_distinct("chunk").alias("n"), F.count("*").alias("rows"))
    found = {r.k: (r.n, r.rows) for r in parts.collect()}
    assert found.pop("busy") == (10, 1000) and found.pop(None) == (2, 200)
    assert len(found) == 200 and set(found.values()) == {(1, 5)}

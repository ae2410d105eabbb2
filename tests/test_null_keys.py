"""A NULL key is a key like any other, however its rows are spread."""

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.prefix import prefix_aggregate
from eventide.operators.user_code import apply_to_groups


def test_carry_reaches_later_buckets_of_a_null_key(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 11, 7), ("a", 12, 1), (None, 21, 2)], "k string, at long, v long")
    out = prefix_aggregate(rows, ["at"], {"top": (F.col("v"), "max")}, keys=["k"], bucket=(F.col("at") / 10).cast("long"))
    assert {r["at"]: r["top"] for r in out.collect()} == {1: None, 11: 5, 12: None, 21: 7}


def test_group_with_null_key_reaches_one_call(spark):
    rows = spark.range(50).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        out = apply_to_groups(rows, ["k"], lambda pdf: pd.DataFrame({"n": [len(pdf)]}), "n long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r["n"] for r in out] == [50]

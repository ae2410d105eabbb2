"""Stored tables that streams keep current: rows are replaced in place, whatever comes late or twice.

A board is a Parquet folder with one partition per part of its rows. A micro-batch rewrites only the
parts it touches, with values that don't depend on what was written before, so a repeated batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import bucket_index, micros
from eventide.operators.joins import asof_match, gate


class StoredParts:
    """A Parquet table whose partitions (by the columns ``parts``) are replaced one by one."""

    def __init__(self, spark: SparkSession, path: str, fields: str, parts: str):
        self.spark, self.path = spark, path
        self.schema = T.StructType.fromDDL(f"{fields}, {parts}")
        self.parts = T.StructType.fromDDL(parts).fieldNames()

    def read(self) -> DataFrame:
        """All rows; none if nothing was written yet."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` over the partitions they are in; others stay."""
        rows = rows.select(self.schema.fieldNames())
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.parts).parquet(self.path)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace or add the rows with the given ``keys``, which never change their partition."""
        touched = rows.select(self.parts).distinct()
        others = self.read().join(F.broadcast(touched), self.parts, "left_semi")  # partitions of one batch
        self.replace(others.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows.select(self.schema.fieldNames())))


class HourlyTraffic:
    """Micro-batch handler over (hour, pv, uv): views, and visitors seen for the first time in their hour.

    ``changes`` holds what each batch adds to each hour, ``board`` the current rows. An hour is open
    while no later one has a view.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.changes = StoredParts(spark, os.path.join(folder, "changes"), "pv bigint, uv bigint", "hour bigint, batch bigint")
        self.board = StoredParts(spark, os.path.join(folder, "board"), "pv bigint, uv bigint, is_open boolean", "hour bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("hour").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
        self.changes.replace(added.withColumn("batch", F.lit(batch_id)))
        changes = self.changes.read()
        own = F.col("batch") == batch_id
        latest, before = changes.agg(F.max("hour"), F.max(F.when(~own, F.col("hour")))).first()
        touched = changes.where(own | (F.col("hour") == F.lit(before))).select("hour").distinct()
        totals = changes.join(F.broadcast(touched), "hour", "left_semi").groupBy("hour")  # at most the hours of one batch
        self.board.replace(totals.agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).withColumn("is_open", F.col("hour") == F.lit(latest)))


SENSOR_COUNTS = "readings bigint, last struct<ts: timestamp, seq: bigint, temp: double>, alerts bigint, forwarded bigint"
SENSOR_INPUTS = "seq bigint, sensor_id string, ts timestamp, temp double, duration_ms bigint, level string"


def _combined(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("readings", "alerts", "forwarded")]
    return rows.groupBy(*keys).agg(*sums, F.max("last").alias("last"))


class SensorStatus:
    """Micro-batch handler over readings, smoke levels and switches (``kind`` reading, smoke or switch).

    All rows are kept by slots of their own time. A batch recounts the slots it can change: those of new
    readings, those between a new smoke level and the next one, and those that a new switch's opening or closing
    reaches. Slots add up to days and days to the board, so late rows of either kind correct it.
    """

    def __init__(self, spark: SparkSession, folder: str, slot: str | int = "10 minutes"):
        table = lambda name, fields, parts: StoredParts(spark, os.path.join(folder, name), fields, parts)
        self.slot = micros(slot)
        self.inputs = table("inputs", SENSOR_INPUTS, "kind string, slot bigint, batch bigint")
        self.slots = table("slots", f"sensor_id string, {SENSOR_COUNTS}", "day bigint, slot bigint")
        self.days = table("days", f"sensor_id string, {SENSOR_COUNTS}", "day bigint")
        self.board = table("board", f"sensor_id string, {SENSOR_COUNTS}", "share bigint")

    def _reach(self, rows: DataFrame, start: Column, end: Column, low: int, high: int) -> DataFrame:
        """``rows`` once for each slot from ``start`` to ``end`` (micros) within the slots that have readings."""
        first, last = F.greatest(F.floor(start / self.slot), F.lit(low)), F.least(F.floor(end / self.slot), F.lit(high))
        return rows.where(first <= last).withColumn("slot", F.explode(F.sequence(first, last)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("slot", bucket_index(F.col("ts"), self.slot)).withColumn("batch", F.lit(batch_id))
        self.inputs.replace(placed.repartition("kind", "slot"))
        inputs, new = self.inputs.read(), F.col("batch") == batch_id
        readings, smoke, switches = (inputs.where(F.col("kind") == kind) for kind in ("reading", "smoke", "switch"))
        switches = switches.where("duration_ms IS NOT NULL")
        low, high = readings.agg(F.min("slot"), F.max("slot")).first()
        if low is None:
            return
        # An opening reaches as far as its duration. A closing also ends gates opened before it, none longer than the longest.
        longest = switches.agg(F.max("duration_ms")).first()[0] or 0
        start = F.unix_micros("ts")
        reached = self._reach(switches, start, start + (F.col("duration_ms") + longest) * 1000, low, high)
        levels = smoke.select("ts", "batch", F.lead("ts").over(Window.orderBy("ts")).alias("next"))  # the small control table
        changed = self._reach(levels.where(new), start, F.coalesce(F.unix_micros("next"), F.lit((high + 1) * self.slot)), low, high)
        touched = readings.where(new).select("slot").union(reached.where(new).select("slot")).union(changed.select("slot")).distinct()
        touched = F.broadcast(touched)  # at most the slots that have readings

        rows = readings.join(touched, "slot", "left_semi").select("seq", "sensor_id", "ts", "temp", "slot")
        near = reached.join(touched, "slot", "left_semi").select("seq", "sensor_id", "ts", "duration_ms").distinct()
        alerts = asof_match(rows.where("temp > 0"), smoke.select("ts", "level"), F.col("level") == "HIGH")
        passed = gate(rows, near, ["sensor_id"])
        none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
        last, unknown = F.struct("ts", "seq", "temp"), F.lit(None).cast("struct<ts: timestamp, seq: bigint, temp: double>")
        count = lambda of, *values: of.select("sensor_id", "slot", *[v.alias(n) for v, n in zip(values, ("readings", "alerts", "forwarded", "last"))])
        counted = count(rows, one, none, none, last).union(count(alerts, none, one, none, unknown)).union(count(passed, none, none, one, unknown))
        day = F.floor(F.col("slot") * self.slot / micros("1 day")).alias("day")
        self.slots.replace(_combined(counted.withColumn("day", day), ["sensor_id", "day", "slot"]))
        days = touched.select(day).distinct()
        self.days.replace(_combined(self.slots.read().join(F.broadcast(days), "day", "left_semi"), ["sensor_id", "day"]))
        self.board.replace(_combined(self.days.read(), ["sensor_id"]).withColumn("share", F.pmod(F.xxhash64("sensor_id"), F.lit(16))))

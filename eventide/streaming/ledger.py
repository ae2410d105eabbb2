"""Per-batch records of a streaming job, written idempotently by batch id."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FINAL_BATCH = 1 << 62

_MARKS = T.StructType([T.StructField("high_us", T.LongType())])


class BatchLedger:
    """Tables under one folder, partitioned by ``batch_id``; each batch overwrites only its own partition."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._marks: dict[int, int | None] | None = None

    def _load_marks(self) -> dict[int, int | None]:
        """High-water marks by batch id: read once from disk (for a resumed job), then kept current."""
        if self._marks is None:
            self._marks = {}
            for r in self.read("marks", _MARKS).collect():
                self._marks[r["batch_id"]] = r["high_us"]
        return self._marks

    def _root(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self._root(name), f"batch_id={batch_id}"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All partitions written so far, with a ``batch_id`` column; none if nothing was written yet."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        return self._read(self._root(name), full, self._root(name))

    def read_batch(self, name: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        """What one batch wrote, found by its folder's name; no rows if it wrote nothing."""
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        path = os.path.join(self._root(name), f"batch_id={batch_id}")
        return self._read(path, schema, path)

    def _read(self, path: str, schema: T.StructType, base: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("basePath", base).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def high_before(self, batch_id: int) -> int | None:
        """Largest event time (micros) recorded by batches before ``batch_id``."""
        values = [v for b, v in self._load_marks().items() if b < batch_id and v is not None]
        return max(values, default=None)

    def record_high(self, batch_id: int, high_us: int | None) -> None:
        self.write(self.spark.createDataFrame([(high_us,)], _MARKS), "marks", batch_id)
        self._load_marks()[batch_id] = high_us

    def last_batch(self, before: int = FINAL_BATCH) -> int | None:
        return max((b for b in self._load_marks() if b < before), default=None)

"""Readers for the event tables and raw line inputs.

Every table is read with a declared schema, so nothing is inferred from data and
a scan reads only the columns a job selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "behavior_lines": LINES,
    "access_log_lines": LINES,
    "text_lines": LINES,
    "keyed_time_lines": T.StructType(
        [T.StructField("line_no", T.LongType()), T.StructField("feed", T.StringType()), T.StructField("value", T.StringType())]
    ),
    "sensor_readings": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("sensor_id", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("temp", T.DoubleType()),
        ]
    ),
    "smoke_levels": T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("level", T.StringType())]),
    "sensor_switches": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("sensor_id", T.StringType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "login_events": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("ip", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "order_events": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "pay_receipts": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
    "app_marketing": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` read as Parquet with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw text lines as (line_no, value).

    ``fmt="text"`` reads plain files, one value per line, numbering lines by their
    position in the input (file order, then offset), which is their arrival order.
    Only a line feed ends a line.
    """
    if fmt == "parquet":
        return spark.read.schema(LINES).parquet(path)
    from pyspark.sql import functions as F

    raw = spark.read.text(path, lineSep="\n")
    return raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value"))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (value) of plain text files in a folder as a stream, each file read once when it appears.

    Only a line feed ends a line: a carriage return stays part of its value.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def stream_table(
    spark: SparkSession, path: str, name: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of table ``name`` under ``path`` as a streaming source, consumed as they appear.

    The table is ``<name>.parquet``, a file or a folder of part files; ``glob`` selects
    files right under ``path`` instead.  Files are consumed in arrival order, one
    micro-batch per ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(path)
    # As a pattern, the path may name a single file, which a stream takes no other way.
    return reader.parquet(f"{path.rstrip('/')}/{{{name}.parquet}}")

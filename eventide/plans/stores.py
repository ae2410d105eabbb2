"""Jobs that keep external stores current: latest values per key, search documents, topic messages.

Each job returns the content its store ends with; pass a client or connection
factory to also write it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.sinks import document_body, index_documents, latest_by_key, publish_lines, upsert_rows, write_hash
from eventide.sources.tables import read_table


def latest_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "sensor_readings").where(F.col("temp").isNotNull())
    return latest_by_key(readings, ["sensor_id"], ["temp"], "seq")


def latest_temp_upsert(
    spark: SparkSession, data_dir: str, connect: Callable[[], Any] | None = None, table: str = "sensor_latest", dialect: str = "ansi"
) -> DataFrame:
    """Each sensor's latest non-NULL temperature, upserted into a relational table keyed by sensor_id."""
    rows = latest_temperatures(spark, data_dir)
    if connect is not None:
        upsert_rows(rows, connect, table, ["sensor_id"], ["temp"], dialect=dialect)
    return rows


def decimal_text(col: str) -> Column:
    """Shortest decimal text of a double, without an exponent where 38 digits hold it."""
    text = F.col(col).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def latest_temp_kv(spark: SparkSession, data_dir: str, client: Callable[[], Any] | None = None, name: str = "sensor") -> DataFrame:
    """Each sensor's latest temperature as text in the key-value hash 'sensor'."""
    rows = latest_temperatures(spark, data_dir).select(F.col("sensor_id").alias("field"), decimal_text("temp").alias("value"))
    if client is not None:
        write_hash(rows, name, "field", "value", client)
    return rows


DOC_SCHEMA = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("temp", T.DoubleType())]
)


def reading_documents(
    spark: SparkSession, data_dir: str, client: Callable[[], Any] | None = None, index: str = "sensor_readings"
) -> DataFrame:
    """One search document per reading with doc_id = seq, returned as the index reads back."""
    docs = read_table(spark, data_dir, "sensor_readings").select(
        F.col("seq").cast("string").alias("doc_id"), document_body(["sensor_id", "ts", "temp"]).alias("body")
    )
    if client is not None:
        index_documents(docs, index, "doc_id", "body", client)
    back = docs.select("doc_id", F.from_json("body", DOC_SCHEMA, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("d"))
    return back.select("doc_id", "d.sensor_id", "d.ts", "d.temp")


def behavior_to_topic(spark: SparkSession, data_dir: str, servers: str | None = None, topic: str = "behavior") -> DataFrame:
    """Every behaviour line, unchanged, as one keyless message; returns the messages' values."""
    lines = read_table(spark, data_dir, "behavior_lines")
    if servers is not None:
        publish_lines(lines.orderBy("line_no"), servers, topic)
    return lines.select("value")


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

LATEST_TEMP_UPSERT_SQL = "SELECT sensor_id, arg_max(temp, seq) AS temp FROM sensor_readings WHERE temp IS NOT NULL GROUP BY ALL"
LATEST_TEMP_KV_SQL = (
    "SELECT sensor_id AS field, CAST(arg_max(temp, seq) AS VARCHAR) AS value FROM sensor_readings WHERE temp IS NOT NULL GROUP BY ALL"
)
READING_DOCUMENTS_SQL = "SELECT CAST(seq AS VARCHAR) AS doc_id, sensor_id, ts, temp FROM sensor_readings"
BEHAVIOR_TO_TOPIC_SQL = "SELECT value FROM behavior_lines"

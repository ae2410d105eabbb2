"""Jobs that exercise user code: SQL functions and aggregates, map/filter/flat-map, table aggregates, window code."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.strings import register_string_hash_code
from eventide.operators.prefix import DEFAULT_ROWS_PER_BUCKET
from eventide.operators.user_code import map_rows, register_mean_aggregate, register_table_function, table_aggregate, window_apply
from eventide.sources.tables import read_table

READINGS_VIEW = "sensor_readings_udf"


def fingerprint_keys(spark: SparkSession, data_dir: str, factor: int = 31) -> DataFrame:
    """Each reading's sensor id through the registered SQL function string_hash_code(id, factor)."""
    fn = register_string_hash_code(spark)
    read_table(spark, data_dir, "sensor_readings").createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"SELECT seq, sensor_id, {fn}(sensor_id, {int(factor)}) AS code FROM {READINGS_VIEW}")


def in_parts(df: DataFrame, key: str, row_id: str, rows: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``chunk``, which splits keys of more than ``rows`` rows into parts of about so many and leaves others whole.

    So there are hardly more parts than keys, however many rows and keys there are.
    """
    busy = df.groupBy(F.col(key).alias("busy")).agg(F.ceil(F.count("*") / rows).alias("parts")).where("parts > 1")
    # Fewer busy keys than one for every ``rows`` rows.
    marked = df.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("busy")), "left")
    return marked.withColumn("chunk", F.coalesce(F.pmod(F.xxhash64(row_id), "parts"), F.lit(0))).drop("busy", "parts")


def udaf_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor from a registered user-defined aggregate of sum and count.

    The SQL accumulates per sensor, a busy one's readings in bounded parts, then merges per sensor.
    """
    partial, merge = register_mean_aggregate(spark, "avg_temp")
    readings = read_table(spark, data_dir, "sensor_readings").select("seq", "sensor_id", "temp")
    in_parts(readings, "sensor_id", "seq").createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"""
        SELECT sensor_id, CASE WHEN acc[1] = 0 THEN NULL ELSE acc[0] / acc[1] END AS avg_temp
        FROM (SELECT sensor_id, {merge}(acc) AS acc
              FROM (SELECT sensor_id, chunk, {partial}(temp) AS acc FROM {READINGS_VIEW} GROUP BY sensor_id, chunk)
              GROUP BY sensor_id)
    """)


MAPPED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def celsius_readings(pdf: pd.DataFrame) -> pd.DataFrame:
    """User map and filter: readings with a temperature, converted to Celsius."""
    kept = pdf[pdf["temp"].notna()]
    return pd.DataFrame(
        {"source": "sensor_readings", "row_id": kept["seq"], "item": kept["sensor_id"], "value": (kept["temp"] - 32.0) * 5.0 / 9.0}
    )


def words_of_lines(pdf: pd.DataFrame) -> pd.DataFrame:
    """User flat-map: every non-empty space-separated word of a line, with its length."""
    words = pdf.assign(item=pdf["value"].str.split(" ")).explode("item")
    words = words[words["item"].notna() & (words["item"] != "")]
    return pd.DataFrame(
        {"source": "text_lines", "row_id": words["line_no"], "item": words["item"], "value": words["item"].str.len().astype(float)}
    )


def map_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User map, filter and flat-map functions over sensor readings and text lines, as one table."""
    readings = map_rows(read_table(spark, data_dir, "sensor_readings"), celsius_readings, MAPPED_SCHEMA)
    words = map_rows(read_table(spark, data_dir, "text_lines"), words_of_lines, MAPPED_SCHEMA)
    return readings.unionByName(words)


TOP2_SCHEMA = "sensor_id string, temp double, rnk int"


def top_two(pdf: pd.DataFrame) -> pd.DataFrame:
    """User table aggregate: the two highest non-NULL temperatures per sensor, ranked."""
    vals = pdf[pdf["temp"].notna()].sort_values(["sensor_id", "temp"], ascending=[True, False])
    vals = vals.assign(rnk=vals.groupby("sensor_id").cumcount() + 1)
    return vals[vals["rnk"] <= 2][["sensor_id", "temp", "rnk"]].astype({"rnk": "int32"})


def table_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user table aggregate (top two temperatures) applied to batches of readings, then per sensor."""
    readings = read_table(spark, data_dir, "sensor_readings").select("sensor_id", "temp")
    return table_aggregate(readings, ["sensor_id"], top_two, TOP2_SCHEMA, reapplicable=True)


WINDOW_SCHEMA = (
    "sensor_id string, window_start timestamp, window_end timestamp, n bigint, low double, high double, first_temp double"
)


def window_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """User window code: row count, true low and high, and the first non-NULL temperature in time order."""
    ordered = pdf.sort_values(["sensor_id", "window_start", "ts", "seq"])
    g = ordered.groupby(["sensor_id", "window_start", "window_end"], sort=False)
    out = g.agg(n=("seq", "size"), low=("temp", "min"), high=("temp", "max"), first_temp=("temp", "first")).reset_index()
    return out[["sensor_id", "window_start", "window_end", "n", "low", "high", "first_temp"]]


def window_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code over every sensor's 5 s window, given all the window's rows and bounds."""
    readings = read_table(spark, data_dir, "sensor_readings").select("seq", "sensor_id", "ts", "temp")
    return window_apply(readings, ["sensor_id"], "5 seconds", window_summary, WINDOW_SCHEMA)


class HotSpells:
    """User table function: runs of readings above a limit, as start, end, number of readings and peak."""

    def __init__(self, limit: float = 100.0):
        self.limit, self.spell = limit, None

    def step(self, row):
        if row["temp"] is not None and row["temp"] > self.limit:
            key, start, _, n, peak = self.spell or (row["sensor_id"], row["ts"], None, 0, row["temp"])
            self.spell = key, start, row["ts"], n + 1, max(peak, row["temp"])
            return []
        return self.finish()

    def finish(self):
        ended, self.spell = self.spell, None
        return [ended] if ended else []


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of readings above 100 degrees, per sensor and hour, by a user table function called from SQL.

    A run ends with a reading at or below the limit, one without a temperature, or the hour, which
    bounds what one call sees of a busy sensor.
    """
    fields = "sensor_id string, spell_start timestamp, spell_end timestamp, n bigint, peak double"
    function = register_table_function(spark, "hot_spells", HotSpells, fields)
    read_table(spark, data_dir, "sensor_readings").createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"""
        SELECT * FROM {function}(
          TABLE(SELECT sensor_id, unix_seconds(ts) div 3600 AS hour, ts, seq, temp FROM {READINGS_VIEW})
          PARTITION BY (sensor_id, hour) ORDER BY (ts, seq))
    """)


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

TABLE_AGGREGATE_SQL = """
SELECT sensor_id, temp, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY temp DESC) AS INTEGER) AS rnk
FROM sensor_readings WHERE temp IS NOT NULL QUALIFY rnk <= 2
"""

WINDOW_APPLY_SQL = """
SELECT sensor_id, to_timestamp(epoch_ms(ts) // 5000 * 5) AS window_start, to_timestamp(epoch_ms(ts) // 5000 * 5 + 5) AS window_end,
       count(*) AS n, min(temp) AS low, max(temp) AS high, arg_min(temp, (ts, seq)) FILTER (WHERE temp IS NOT NULL) AS first_temp
FROM sensor_readings GROUP BY ALL
"""

HOT_SPELLS_SQL = """
WITH marked AS (
  SELECT *, epoch_ms(ts) // 3600000 AS hour, coalesce(temp > 100, false) AS hot FROM sensor_readings),
runs AS (
  SELECT *, count(*) FILTER (NOT hot) OVER (PARTITION BY sensor_id, hour ORDER BY ts, seq) AS run FROM marked)
SELECT sensor_id, min(ts) AS spell_start, max(ts) AS spell_end, count(*) AS n, max(temp) AS peak
FROM runs WHERE hot GROUP BY sensor_id, hour, run
"""

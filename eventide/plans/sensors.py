"""Sensor-reading jobs: window aggregates, SQL windows, running and top values, routing, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators import joins, stateful
from eventide.operators.prefix import prefix_aggregate, range_bucket
from eventide.operators.ranking import top_k_values
from eventide.operators.sequence import next_rows_within
from eventide.operators.windows import window_aggregate
from eventide.session import job_folder
from eventide.sources.sinks import write_apart
from eventide.sources.tables import read_table

READINGS_VIEW = "sensor_readings_view"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def window_min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest temperature per sensor in each 5 s window."""
    out = window_aggregate(readings(spark, data_dir), ["sensor_id"], "5 seconds", [F.min("temp").alias("min_temp")])
    return out.select("sensor_id", "window_start", "window_end", "min_temp")


def window_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor in each 5 s window."""
    out = window_aggregate(readings(spark, data_dir), ["sensor_id"], "5 seconds", [F.avg("temp").alias("avg_temp")])
    return out.select("sensor_id", "window_start", "window_end", "avg_temp")


def window_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """True lowest and highest temperature per sensor in each 5 s window, with the bounds."""
    out = window_aggregate(
        readings(spark, data_dir), ["sensor_id"], "5 seconds", [F.min("temp").alias("low"), F.max("temp").alias("high")]
    )
    return out.select("sensor_id", "window_start", "window_end", "low", "high")


SQL_TUMBLE_COUNT = f"""
SELECT sensor_id, count(*) AS cnt, window.start AS window_start, window.end AS window_end
FROM {READINGS_VIEW}
WHERE sensor_id = 'source_1'
GROUP BY sensor_id, window(ts, '10 seconds')
"""

SQL_HOP_COUNT = f"""
SELECT sensor_id, count(*) AS cnt, window.start AS window_start, window.end AS window_end
FROM {READINGS_VIEW}
WHERE sensor_id = 'source_1'
GROUP BY sensor_id, window(ts, '10 seconds', '5 seconds')
"""

RENAMED_VIEW = "readings_renamed"

SQL_SENSOR_TUMBLE_COUNTS = f"""
SELECT sensorId AS sensor_id, window.start AS window_start, window.end AS window_end, count(*) AS cnt
FROM {RENAMED_VIEW}
GROUP BY sensorId, window(ts, '10 seconds')
"""


def as_view(df: DataFrame, name: str, renames: dict[str, str] | None = None) -> str:
    """Register ``df`` as a temporary view, optionally renaming columns; returns the view name."""
    if renames:
        df = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
    df.createOrReplaceTempView(name)
    return name


def sql_tumble_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: source_1's readings per 10 s tumbling window."""
    as_view(readings(spark, data_dir), READINGS_VIEW)
    return spark.sql(SQL_TUMBLE_COUNT)


def sql_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: source_1's readings per 10 s window hopping by 5 s."""
    as_view(readings(spark, data_dir), READINGS_VIEW)
    return spark.sql(SQL_HOP_COUNT)


def sensor_tumble_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a view with renamed columns (sensorId, ts, temperature): readings per sensor per 10 s."""
    as_view(readings(spark, data_dir).select("sensor_id", "ts", "temp"), RENAMED_VIEW,
            {"sensor_id": "sensorId", "temp": "temperature"})
    return spark.sql(SQL_SENSOR_TUMBLE_COUNTS)


def running_max(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Per key, the largest non-NULL ``value`` among rows up to and including each row in ``order``."""
    bucket = range_bucket(df, order)
    return prefix_aggregate(df, [order], {name: (F.col(value), "max")}, keys=keys, bucket=bucket, inclusive=True)


def running_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature so far per sensor, for every reading in arrival (seq) order."""
    out = running_max(readings(spark, data_dir), ["sensor_id"], "seq", "temp", "max_temp")
    return out.select("seq", "sensor_id", "ts", "temp", "max_temp")


def sensor_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor over the whole input."""
    return readings(spark, data_dir).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))


def temp_top2(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k highest temperatures of each sensor, ranked; a repeated maximum takes both ranks."""
    return top_k_values(readings(spark, data_dir).select("sensor_id", "temp"), ["sensor_id"], "temp", k)


# Side outputs: route 'output' takes temp below FREEZING_F, route 'output1' temp above HOT_F.
FREEZING_F, HOT_F = 32, 100


def temperature_routes() -> dict:
    return {"output": F.col("temp") < FREEZING_F, "output1": F.col("temp") > HOT_F}


def route(df: DataFrame, routes: dict) -> DataFrame:
    """Every row to route 'main' and, independently, to each route whose condition holds."""
    tags = [F.lit("main")] + [F.when(cond, F.lit(name)) for name, cond in routes.items()]
    return df.select(F.explode(F.array_compact(F.array(*tags))).alias("route"), *df.columns)


def temp_side_outputs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Main output plus freezing (< 32) and hot (> 100) side outputs.

    Each route is written to its own subfolder of ``folder`` (default: a new job folder).
    """
    rows = route(readings(spark, data_dir), temperature_routes()).select("route", "seq", "sensor_id", "ts", "temp")
    return write_apart(rows, "route", folder or job_folder(spark, "temperature-routes"))


def changelog(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Retract changelog of a running count per key: (false, old) then (true, new) per row."""
    bucket = range_bucket(df, order)
    counted = prefix_aggregate(df, [order], {"__before": (F.lit(1), "sum")}, keys=keys, bucket=bucket, inclusive=False)
    c = F.col("__before").cast("bigint")
    changes = F.when(
        c > 0,
        F.array(F.struct(F.lit(False).alias("is_add"), c.alias("cnt")), F.struct(F.lit(True).alias("is_add"), (c + 1).alias("cnt"))),
    ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), (c + 1).alias("cnt"))))
    return counted.select(order, *keys, F.explode(changes).alias("__c")).select(order, "__c.is_add", *keys, "__c.cnt")


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of a continuous count of readings per sensor."""
    return changelog(readings(spark, data_dir).select("seq", "sensor_id"), ["sensor_id"], "seq").select(
        "seq", "is_add", "sensor_id", "cnt"
    )


def smoke_temp_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive readings taken while the latest smoke level is HIGH (LOW before the first level)."""
    positive = readings(spark, data_dir).where(F.col("temp") > 0)
    smoke = read_table(spark, data_dir, "smoke_levels")
    alerts = joins.asof_match(positive, smoke, F.col("level") == F.lit("HIGH"))
    return alerts.select("seq", "sensor_id", "ts", "temp")


def gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive while a switch holds their sensor's gate open."""
    switches = read_table(spark, data_dir, "sensor_switches")
    passed = joins.gate(readings(spark, data_dir), switches, ["sensor_id"])
    return passed.select("seq", "sensor_id", "ts", "temp")


def rising_temp_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature has not dropped for one second after it started rising."""
    return stateful.rising_alerts(readings(spark, data_dir), "1 second")


def sensor_minute_series(spark: SparkSession, data_dir: str, step: str = "1 minute", max_gap: str = "5 minutes") -> DataFrame:
    """An evenly spaced series per sensor: the mean of each ``step``, repeated over gaps of up to ``max_gap``.

    Repeated readings count once. Longer gaps stay open, and nothing is added before a sensor's
    first reading or after its last. Each step looks only as far ahead as a gap may reach, so that
    a sensor's days are handled apart.
    """
    length, reach = micros(step), micros(max_gap) + micros(step)
    distinct = readings(spark, data_dir).where("temp IS NOT NULL").select("sensor_id", "ts", "temp").distinct()
    means = window_aggregate(distinct, ["sensor_id"], step, [F.avg("temp").alias("temp")]).select("sensor_id", "window_start", "temp")
    ahead = next_rows_within(means, ["sensor_id"], [], 1, reach + length, ts="window_start", seq="window_start", bucket="1 day")
    start, following = F.unix_micros("window_start"), F.unix_micros("next1.ts")
    last = F.when(following - start <= reach, following - length).otherwise(start)
    filled = ahead.withColumn("start", start).withColumn("us", F.explode(F.sequence("start", last, F.lit(length))))
    return filled.select("sensor_id", F.timestamp_micros("us").alias("minute_start"), "temp", (F.col("us") > F.col("start")).alias("is_filled"))


# --- Reference statements (DuckDB) used by the tests -------------------------------------------

def _window_sql(aggs: str, size_s: int = 5) -> str:
    return f"""
SELECT sensor_id, to_timestamp(epoch_ms(ts) // {size_s * 1000} * {size_s}) AS window_start,
       to_timestamp(epoch_ms(ts) // {size_s * 1000} * {size_s} + {size_s}) AS window_end, {aggs}
FROM sensor_readings GROUP BY ALL
"""


WINDOW_MIN_TEMP_SQL = _window_sql("min(temp) AS min_temp")
WINDOW_AVG_TEMP_SQL = _window_sql("sum(temp::DECIMAL(38,10))::DOUBLE / count(temp) AS avg_temp")
WINDOW_HIGH_LOW_SQL = _window_sql("min(temp) AS low, max(temp) AS high")
SENSOR_TUMBLE_COUNTS_SQL = _window_sql("count(*) AS cnt", 10)

SQL_TUMBLE_COUNT_SQL = """
SELECT sensor_id, count(*) AS cnt, to_timestamp(epoch_ms(ts) // 10000 * 10) AS window_start,
       to_timestamp(epoch_ms(ts) // 10000 * 10 + 10) AS window_end
FROM sensor_readings WHERE sensor_id = 'source_1' GROUP BY ALL
"""

SQL_HOP_COUNT_SQL = """
SELECT sensor_id, count(*) AS cnt, to_timestamp((epoch_ms(ts) // 5000 - i) * 5) AS window_start,
       to_timestamp((epoch_ms(ts) // 5000 - i) * 5 + 10) AS window_end
FROM sensor_readings, range(0, 2) r(i) WHERE sensor_id = 'source_1' GROUP BY ALL
"""

RUNNING_MAX_TEMP_SQL = """
SELECT seq, sensor_id, ts, temp,
       max(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
FROM sensor_readings
"""

SENSOR_GROUP_COUNT_SQL = "SELECT sensor_id, count(*) AS cnt FROM sensor_readings GROUP BY ALL"

TEMP_TOP2_SQL = """
SELECT sensor_id, temp, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY temp DESC) AS INTEGER) AS rnk
FROM sensor_readings WHERE temp IS NOT NULL QUALIFY rnk <= 2
"""

UDAF_MEAN_TEMP_SQL = """
SELECT sensor_id, sum(temp::DECIMAL(38,10))::DOUBLE / count(temp) AS avg_temp FROM sensor_readings GROUP BY ALL
"""

TEMP_SIDE_OUTPUTS_SQL = """
SELECT 'main' AS route, seq, sensor_id, ts, temp FROM sensor_readings
UNION ALL SELECT 'output', seq, sensor_id, ts, temp FROM sensor_readings WHERE temp < 32
UNION ALL SELECT 'output1', seq, sensor_id, ts, temp FROM sensor_readings WHERE temp > 100
"""

RETRACT_CHANGELOG_SQL = """
WITH c AS (SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1 AS before FROM sensor_readings)
SELECT seq, false AS is_add, sensor_id, before AS cnt FROM c WHERE before > 0
UNION ALL SELECT seq, true AS is_add, sensor_id, before + 1 AS cnt FROM c
"""

SMOKE_TEMP_ALERT_SQL = """
SELECT r.seq, r.sensor_id, r.ts, r.temp
FROM sensor_readings r ASOF LEFT JOIN smoke_levels s ON r.ts >= s.ts
WHERE r.temp > 0 AND s.level = 'HIGH'
"""

GATED_READINGS_SQL = """
WITH ev AS (
  SELECT sensor_id, ts AS t, 0 AS kind FROM sensor_switches WHERE duration_ms IS NOT NULL
  UNION ALL SELECT sensor_id, ts + duration_ms * INTERVAL 1 MILLISECOND, 2 FROM sensor_switches WHERE duration_ms IS NOT NULL),
r AS (
  SELECT r.*, (SELECT arg_max(kind, (t, kind)) FROM ev
               WHERE ev.sensor_id = r.sensor_id AND (ev.t < r.ts OR (ev.t = r.ts AND ev.kind = 0))) AS last_kind
  FROM sensor_readings r)
SELECT seq, sensor_id, ts, temp FROM r WHERE last_kind = 0
"""


def proctime_window_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key over 10 s tumbling and 10 s/5 s hopping windows of processing time.

    Processing time is the wall-clock instant a row is handled: one instant for a
    batch query, one per micro-batch for a stream.
    """
    handled = df.select(*keys, F.current_timestamp().alias("pt"))
    tumbling = handled.groupBy(*keys, F.window("pt", "10 seconds").alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    hopping = handled.groupBy(*keys, F.window("pt", "10 seconds", "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    cols = [*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"]
    return tumbling.select(F.lit("tumble").alias("window_kind"), *cols).unionByName(
        hopping.select(F.lit("hop").alias("window_kind"), *cols)
    )


def proctime_tumble_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor over tumbling and hopping windows of processing time."""
    return proctime_window_counts(readings(spark, data_dir).select("sensor_id"), ["sensor_id"])

SENSOR_MINUTE_SERIES_SQL = """
WITH once AS (SELECT DISTINCT sensor_id, ts, temp FROM sensor_readings WHERE temp IS NOT NULL),
means AS (SELECT sensor_id, date_trunc('minute', ts) AS m, avg(temp) AS temp FROM once GROUP BY ALL),
ahead AS (SELECT *, date_diff('minute', m, lead(m) OVER (PARTITION BY sensor_id ORDER BY m)) AS steps FROM means)
SELECT sensor_id, m + to_minutes(i) AS minute_start, temp, i > 0 AS is_filled
FROM ahead, range(0, 6) r(i) WHERE i = 0 OR (steps <= 6 AND i < steps)
"""

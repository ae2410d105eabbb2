"""Tables stored as folders, outputs written apart, and what a resumed job keeps."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans import behavior, keyed, sensors, stores, streams, text
from eventide.sources.sinks import topic_line_number
from eventide.sources.tables import read_table
from eventide.streaming.ledger import BatchLedger


@pytest.mark.parametrize("job,table", [(streams.append_stream, "sensor_readings"), (streams.page_views_stream, "behavior_lines")])
def test_streams_read_a_file_and_a_folder_alike(spark, sf001, tmp_path, job, table):
    order = read_table(spark, sf001, table).columns[0]
    read_table(spark, sf001, table).repartitionByRange(3, order).write.parquet(str(tmp_path / f"{table}.parquet"))
    one, many = job(spark, sf001), job(spark, str(tmp_path))
    assert one.count() == many.count() > 0
    if job is streams.append_stream:
        assert one.exceptAll(many).count() == 0


def test_ledger_reads_any_path_and_reports_damage(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType())])
    for folder in (str(tmp_path / "plain"), f"file://{tmp_path}/uri"):
        ledger = BatchLedger(spark, folder)
        assert ledger.read("rows", schema).count() == 0
        ledger.write(spark.range(3).withColumnRenamed("id", "n"), "rows", 1)
        assert BatchLedger(spark, folder).read("rows", schema).count() == 3
    for part in (tmp_path / "plain/rows/batch_id=1").glob("part-*"):
        part.write_bytes(b"not a table")  # deliberately damaged for the test
    for check in (tmp_path / "plain/rows/batch_id=1").glob(".part-*.crc"):
        check.unlink()
    with pytest.raises(Exception) as raised:
        BatchLedger(spark, str(tmp_path / "plain")).read("rows", schema).collect()
    assert not isinstance(raised.value, AnalysisException)


def test_messages_of_several_partitions_keep_their_time_order(spark):
    rows = [(k // 3, k % 2, k // 2) for k in range(3000)]
    sent = spark.createDataFrame(rows, "ms long, partition int, offset long").withColumn("at", F.timestamp_millis(F.col("ms") + 1_770_000_000_000))
    got = sent.select("ms", topic_line_number(F.col("at"), F.col("partition"), F.col("offset")).alias("n")).orderBy("n").collect()
    assert [r.ms for r in got] == sorted(r[0] for r in rows) and len({r.n for r in got}) == len(rows)


def test_outputs_are_written_apart(spark, sf001, tmp_path):
    for job, by, values in (
        (behavior.behavior_rows, "is_valid", {"true", "false"}),
        (keyed.late_rows_split, "is_late", {"true", "false"}),
        (keyed.late_windows_split, "is_late", {"true", "false"}),
        (sensors.temp_side_outputs, "route", {"main", "output", "output1"}),
    ):
        folder = str(tmp_path / job.__name__)
        job(spark, sf001, folder=folder)
        assert {d.partition("=")[2] for d in os.listdir(folder) if d.startswith(f"{by}=")} == values
    rejected = spark.read.parquet(str(tmp_path / "behavior_rows/is_valid=false"))
    assert rejected.where("error is null or line_no is null").count() == 0 and rejected.count() > 0


def test_temperatures_have_no_exponent(spark):
    rows = spark.createDataFrame([(12345678.5,), (0.0005,), (72.25,), (1e7,), (-3.0,)], "temp double")
    assert [r[0] for r in rows.select(stores.decimal_text("temp")).collect()] == ["12345678.5", "0.0005", "72.25", "10000000.0", "-3.0"]


def test_split_lines_are_stored_once(spark, tmp_path):
    """Made-up lines of 3 MB in all, each with 40 words: the result's files don't repeat a line for every word."""
    words = "array_join(transform(sequence(1, 40), k -> sha2(concat(id, ' ', k), 256)), '#') AS value"
    spark.range(1200).selectExpr("id AS line_no", words).coalesce(1).write.parquet(f"{tmp_path}/text_lines.parquet")
    text.lateral_split(spark, str(tmp_path)).write.parquet(f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 48_000
    size = lambda name: sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet"))
    assert size("out") < 3 * size("text_lines.parquet")

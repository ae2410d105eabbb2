"""Streaming jobs over tables split into several files (one micro-batch each), stopped and resumed midway."""

import os
import tempfile

import duckdb
import pytest

from eventide.plans import orders, streams
from eventide.streaming.corrections import CorrectedCounts
from eventide.streaming.ledger import BatchLedger
from tests import models
from tests.compare import assert_same, duck, spark_rows
from tests.helpers import at


def _split(src_dir, table, order, parts, upto, out_root, name=None):
    out = os.path.join(out_root, name or table)
    os.makedirs(out, exist_ok=True)
    lo, hi = duckdb.sql(f"select min({order}), max({order}) from '{src_dir}/{table}.parquet'").fetchall()[0]
    step = (hi - lo) // parts + 1
    for i in range(upto):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        if os.path.exists(path):
            continue
        duckdb.sql(
            f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' WHERE {order} >= {lo + i * step} AND {order} < {lo + (i + 1) * step} "
            f"ORDER BY {order}) TO '{path}' (FORMAT parquet)"
        )
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _resumed(spark, job, src_dir, table, order):
    root = tempfile.mkdtemp(prefix="stream-test-")
    folder = os.path.join(root, "job")
    first = _split(src_dir, table, order, 4, 2, root)
    job(spark, first, folder=folder, glob="part-*.parquet", max_files_per_trigger=1).count()
    full = _split(src_dir, table, order, 4, 4, root)
    return job(spark, full, folder=folder, glob="part-*.parquet", max_files_per_trigger=1)


CASES = [
    (streams.hot_urls_stream, "access_log_lines", "line_no", streams.HOT_URLS_STREAM_SQL),
    (streams.marketing_by_channel_stream, "app_marketing", "seq", streams.MARKETING_BY_CHANNEL_STREAM_SQL),
    (streams.login_fail_stream, "login_events", "seq", streams.LOGIN_FAIL_STREAM_SQL),
    (streams.order_timeout_stream, "order_events", "seq", streams.ORDER_TIMEOUT_STREAM_SQL),
    (streams.page_views_stream, "behavior_lines", "line_no", streams.PAGE_VIEWS_STREAM_SQL),
    (streams.late_corrections_stream, "keyed_time_lines", "line_no", streams.LATE_CORRECTIONS_STREAM_SQL),
]


@pytest.mark.parametrize("job,table,order,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_resumes_without_loss_or_repeats(spark, sf001, job, table, order, sql):
    assert_same(_resumed(spark, job, sf001, table, order), sf001, sql)


def test_rising_stream_resumes(spark, sf001):
    out = _resumed(spark, streams.rising_temp_alert_stream, sf001, "sensor_readings", "seq")
    rows = duck(sf001, "SELECT seq, sensor_id, ts, temp, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM sensor_readings")
    kept = rows[rows.mx.isna() | (rows.ts >= rows.mx)]
    recs = [
        dict(sensor_id=r.sensor_id, seq=r.seq, t=r.ts.value // 1000, temp=None if r.temp != r.temp else r.temp)
        for r in kept.itertuples()
    ]
    got = {tuple(r) for r in out.selectExpr("sensor_id", "unix_micros(alert_ts)", "armed_seq").collect()}
    assert got == models.rising_alerts(recs)


def test_checkpointed_copy_resumes(spark, sf001):
    out = _resumed(spark, streams.checkpointed_ingest, sf001, "sensor_readings", "seq")
    assert_same(out, sf001, streams.CHECKPOINTED_INGEST_SQL)


def test_payment_stream_equals_matching_whole_tables(spark, sf001):
    """Both tables come as folders of part files; the job stops after half of them and resumes."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    for upto in (1, 2):
        for table in ("order_events", "pay_receipts"):
            _split(sf001, table, "seq", 2, upto, root, f"{table}.parquet")
        out = streams.payment_reconciliation_stream(spark, root, folder=os.path.join(root, "job"), max_files_per_trigger=1)
        assert out.count() > 0
    whole = orders.payment_reconciliation(spark, sf001)
    assert spark_rows(out, whole.columns) == spark_rows(whole)


def test_published_counts_are_corrected(spark):
    """Made-up lines: window 0-5 s closes at 10 s, is corrected by a late line, then drops one."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    handler = CorrectedCounts(BatchLedger(spark, root), "5 seconds", "5 seconds", "5 seconds")
    for batch_id, lines in enumerate([[(1, 1), (2, 11)], [(3, 2), (4, 16)], [(5, 3)]]):
        rows = spark.createDataFrame([(n, "a", at(s)) for n, s in lines], "line_no long, key string, ts timestamp")
        handler(rows, batch_id)
    handler.flush()
    published = spark.read.parquet(f"{root}/published").orderBy("batch_id", "start_us").collect()
    assert [(r["start_us"] // 1_000_000, r["cnt"]) for r in published] == [(0, 1), (0, 2), (10, 1), (15, 1)]
    assert [r["line_no"] for r in spark.read.parquet(f"{root}/dropped").collect()] == [5]


def test_processing_time_counts_hold_every_reading(spark, sf001):
    out = _resumed(spark, streams.proctime_counts_stream, sf001, "sensor_readings", "seq")
    readings = duck(sf001, "SELECT count(*) n FROM sensor_readings")["n"][0]
    totals = {r["window_kind"]: r["n"] for r in out.groupBy("window_kind").agg({"cnt": "sum"}).toDF("window_kind", "n").collect()}
    assert totals == {"tumble": readings, "hop": 2 * readings}


def test_wallclock_timers_one_per_key_and_batch(spark, sf001):
    import pyspark.sql.functions as F

    out = _resumed(spark, streams.wallclock_timers_stream, sf001, "keyed_time_lines", "line_no")
    keys = duck(sf001, "SELECT count(DISTINCT split_part(value, ' ', 1)) n FROM keyed_time_lines WHERE value <> ''")["n"][0]
    per_key = out.groupBy("key").agg(F.count_distinct("fire_ts").alias("n")).collect()
    assert 0 < len(per_key) <= keys and all(1 <= r.n <= 4 for r in per_key)

"""Sequential jobs against row-by-row Python models, and sketches against exact counts."""

import os

import duckdb
import pytest

from eventide.plans import behavior, extensions, logins, orders, sensors
from tests import models


def _rows(sql):
    con = duckdb.connect()
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_rising_temp_alert(spark, data_dir):
    recs = _rows(f"select sensor_id, seq, epoch_us(ts) t, temp from '{data_dir}/sensor_readings.parquet'")
    got = {tuple(r) for r in sensors.rising_temp_alert(spark, data_dir).selectExpr("sensor_id", "unix_micros(alert_ts)", "armed_seq").collect()}
    assert got == models.rising_alerts(recs)


def test_login_fail_bursts(spark, data_dir):
    recs = _rows(f"select user_id, seq, epoch_us(ts) t, event_type from '{data_dir}/login_events.parquet'")
    out = logins.login_fail_bursts(spark, data_dir).selectExpr("user_id", "unix_micros(alert_ts)", "unix_micros(first_ts)", "n_events")
    assert sorted(tuple(r) for r in out.collect()) == models.failure_bursts(recs)


def test_order_status_timer(spark, data_dir):
    recs = _rows(f"select order_id, seq, epoch_us(ts) t, event_type from '{data_dir}/order_events.parquet'")
    out = orders.order_status_timer(spark, data_dir).selectExpr("order_id", "status", "seq", "unix_micros(event_ts)")
    assert sorted(tuple(r) for r in out.collect()) == models.order_status(recs)


def test_payment_reconciliation(spark, data_dir):
    pays = _rows(f"select order_id, seq, epoch_us(ts) t from '{data_dir}/order_events.parquet' where event_type = 'pay'")
    receipts = _rows(f"select order_id, seq, epoch_us(ts) t, channel from '{data_dir}/pay_receipts.parquet'")
    out = orders.payment_reconciliation(spark, data_dir).selectExpr(
        "order_id", "status", "pay_seq", "unix_micros(pay_ts)", "receipt_seq", "unix_micros(receipt_ts)", "channel"
    )
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=str) == sorted(models.reconcile(pays, receipts), key=str)
    assert sum(1 for r in got if r[2] is not None) == len(pays)
    assert sum(1 for r in got if r[4] is not None) == len(receipts)


def test_fingerprint_keys_match_java_string_hash(spark, data_dir):
    def java_hash(s, factor):
        h = 0
        raw = s.encode("utf-16-be")
        for i in range(0, len(raw), 2):
            h = (31 * h + int.from_bytes(raw[i : i + 2], "big")) % 2**32
        c = (h * factor) % 2**32
        return c - 2**32 if c >= 2**31 else c

    rows = extensions.fingerprint_keys(spark, data_dir).collect()
    assert rows and all(r.code == java_hash(r.sensor_id, 31) for r in rows)


def test_visitor_sketches_within_bounds(spark, data_dir):
    exact = {r.window_start: r.uv for r in behavior.unique_visitors_hourly(spark, data_dir).collect()}
    hll = {r.window_start: r.uv for r in behavior.unique_visitors_hll(spark, data_dir).collect()}
    bloom = {r.window_start: r.uv for r in behavior.unique_visitors_bloom(spark, data_dir).collect()}
    assert set(exact) == set(hll) == set(bloom)
    for w, e in exact.items():
        assert abs(hll[w] - e) <= 0.03 * e + 1
        assert 0.98 * e <= bloom[w] <= e and bloom[w] >= 1


def test_map_rows_and_proctime_counts(spark, data_dir):
    mapped = extensions.map_rows_job(spark, data_dir)
    readings = _rows(f"select count(*) n from '{data_dir}/sensor_readings.parquet' where temp is not null")[0]["n"]
    assert mapped.where("source = 'sensor_readings'").count() == readings
    counts = sensors.proctime_tumble_count(spark, data_dir)
    total = _rows(f"select count(*) n from '{data_dir}/sensor_readings.parquet'")[0]["n"]
    assert counts.where("window_kind = 'tumble'").agg({"cnt": "sum"}).first()[0] == total
    assert counts.where("window_kind = 'hop'").agg({"cnt": "sum"}).first()[0] == 2 * total

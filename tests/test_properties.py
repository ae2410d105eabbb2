"""Property tests: stateful operators equal row-by-row models on small random inputs,
whatever the partitioning and bucket sizes.  The keys and times are made up for the test."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import stateful
from eventide.operators.prefix import prefix_aggregate, range_bucket
from tests import models
from tests.helpers import at

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

times = st.integers(min_value=0, max_value=40).map(lambda t: t * 500_000)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), times, st.one_of(st.none(), st.integers(0, 4).map(float))), max_size=25))
def test_rising_alerts_property(spark, rows):
    data = [(i, k, at(t / 1e6), v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts timestamp, temp double").repartition(3)
    got = {tuple(r) for r in stateful.rising_alerts(df, "1 second").selectExpr("sensor_id", "unix_micros(alert_ts)", "armed_seq").collect()}
    recs = [dict(sensor_id=k, seq=i, t=t, temp=v) for i, (k, t, v) in enumerate(rows)]
    assert got == models.rising_alerts(recs)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), times, st.sampled_from(["fail", "fail", "success", "logout"])), max_size=25))
def test_failure_bursts_property(spark, rows):
    data = [(i, k, "198.51.100.1", e, at(t / 1e6)) for i, (k, t, e) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user_id string, ip string, event_type string, ts timestamp")
    out = stateful.failure_bursts(df).selectExpr("user_id", "unix_micros(alert_ts)", "unix_micros(first_ts)", "n_events")
    recs = [dict(user_id=k, seq=i, t=t, event_type=e) for i, (k, t, e) in enumerate(rows)]
    assert sorted(tuple(r) for r in out.collect()) == models.failure_bursts(recs)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]), times.map(lambda t: t * 4), st.sampled_from(["create", "create", "pay", "cancel"])), max_size=20))
def test_order_status_property(spark, rows):
    data = [(i, k, e, at(t / 1e6)) for i, (k, t, e) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, order_id string, event_type string, ts timestamp")
    out = stateful.order_status(df).selectExpr("order_id", "status", "seq", "unix_micros(event_ts)")
    recs = [dict(order_id=k, seq=i, t=t, event_type=e) for i, (k, t, e) in enumerate(rows)]
    assert sorted(tuple(r) for r in out.collect()) == models.order_status(recs)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["o1", "o2"]), times.map(lambda t: t * 4)), max_size=12),
    st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3"]), times.map(lambda t: t * 4)), max_size=12),
)
def test_reconcile_property(spark, left, right):
    l = spark.createDataFrame([(k, i, at(t / 1e6)) for i, (k, t) in enumerate(left)], "order_id string, seq long, ts timestamp")
    r = spark.createDataFrame([(k, i, at(t / 1e6), "card") for i, (k, t) in enumerate(right)], "order_id string, seq long, ts timestamp, channel string")
    out = stateful.reconcile(l, r).selectExpr("order_id", "status", "pay_seq", "unix_micros(pay_ts)", "receipt_seq", "unix_micros(receipt_ts)", "channel")
    exp = models.reconcile([dict(order_id=k, seq=i, t=t) for i, (k, t) in enumerate(left)],
                           [dict(order_id=k, seq=i, t=t, channel="card") for i, (k, t) in enumerate(right)])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(exp, key=str)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=8))
def test_prefix_aggregate_any_bucket_size(spark, rows, per_bucket):
    df = spark.createDataFrame([(i * 3, k, v) for i, (k, v) in enumerate(rows)], "o long, k string, v long")
    out = prefix_aggregate(df, ["o"], {"m": (F.col("v"), "max"), "s": (F.lit(1), "sum")}, keys=["k"],
                           bucket=range_bucket(df, "o", per_bucket), inclusive=False)
    got = {r.o: (r.m, r.s) for r in out.collect()}
    for i, (k, v) in enumerate(rows):
        before = [vv for kk, vv in rows[:i] if kk == k]
        vals = [x for x in before if x is not None]
        assert got[i * 3] == (max(vals) if vals else None, len(before))

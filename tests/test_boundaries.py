"""Golden and boundary cases on frames the tests build (all ids, addresses and words are made up)."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.strings import java_split, register_string_hash_code, utf16_length
from eventide.operators import joins, stateful
from eventide.operators.patterns import consecutive_matches, followed_within
from eventide.operators.ranking import top_k_values, top_n
from eventide.operators.windows import sliding_count, window_aggregate
from eventide.plans import keyed as K
from eventide.plans.logins import fail_triples
from eventide.plans.orders import classify_orders
from eventide.sources.parsers import parse_access_log, parse_behavior, parse_keyed_times
from tests.helpers import at, micros_of, us

KEYED = "line_no long, key string, ts timestamp"


def keyed(spark, seconds):
    return spark.createDataFrame([(i, "k", at(s)) for i, s in enumerate(seconds)], KEYED)


def test_split_keeps_inner_empty_tokens_and_drops_trailing(spark):
    df = spark.createDataFrame([("a##b##",), ("",), ("###",), ("#a",), ("a",)], "v string")
    got = [r[0] for r in df.select(java_split(F.col("v"), "#")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["a"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a\U0001F600é",), ("",)], "v string")
    assert [r[0] for r in df.select(utf16_length(F.col("v"))).collect()] == [4, 0]


def test_string_hash_code_examples(spark):
    register_string_hash_code(spark)
    row = spark.sql(
        "SELECT string_hash_code('source_1', 31), string_hash_code('a', 31), string_hash_code('', 31), string_hash_code(NULL, 31)"
    ).first()
    assert tuple(row) == (-1698412397, 3007, 0, None)
    # 'é', U+1F600 and 'x': the emoji is the surrogate pair D83D DE00
    h = 0
    for unit in (0xE9, 0xD83D, 0xDE00, 0x78):
        h = (31 * h + unit) % 2**32
    expected = (h * 3) % 2**32
    expected -= 2**32 if expected >= 2**31 else 0
    assert spark.sql("SELECT string_hash_code('\u00e9\U0001F600x', 3)").first()[0] == expected


def test_behavior_line_parsing(spark):
    lines = spark.createDataFrame(
        [(1, "7,42,2,pv,1704067200"), (2, "7,42"), (3, ""), (4, "7,42,2,pv,1704067200\r"), (5, "7,42,2,pv,1704067200,"),
         (6, "7,42,2,PV,12.5"), (7, "7,42,2,pv,+5,extra")],
        "line_no long, value string",
    )
    rows = {r.line_no: r for r in parse_behavior(lines).collect()}
    assert rows[1].is_valid and micros_of(rows[1].ts) == us(1704067200) and rows[1].behavior == "pv"
    assert [rows[i].is_valid for i in (2, 3, 4, 5, 6, 7)] == [False, False, False, True, False, True]
    assert rows[2].user_id is None and rows[2].error
    assert rows[7].error is None and micros_of(rows[7].ts) == us(5)


def test_access_log_parsing(spark):
    lines = spark.createDataFrame(
        [(1, "192.0.2.1 - u7 01/01/2024:00:00:05 +0000 GET /item/42"),
         (2, "192.0.2.1 - u7 31/02/2024:00:00:05 +0000 GET /item/42"),
         (3, "192.0.2.1 -  - 01/01/2024:00:00:05 +0000 GET /"),
         (4, "192.0.2.1 - - 2024-01-01T00:00:05 +0000 GET /"),
         (5, "192.0.2.1 - - 01/01/2024:00:00:05 +0800"),
         (6, "192.0.2.1 - - 01/01/2024:00:00:05 -0500 POST /a HTTP/1.1 200")],
        "line_no long, value string",
    )
    rows = {r.line_no: r for r in parse_access_log(lines).collect()}
    r = rows[1]
    assert (r.ip, r.user_id, r.method, r.url, micros_of(r.ts)) == ("192.0.2.1", "u7", "GET", "/item/42", us(1704067205))
    assert [rows[i].is_valid for i in range(2, 7)] == [False, False, False, False, True]


def test_keyed_time_parsing(spark):
    lines = spark.createDataFrame(
        [(1, "feed_a", "dev-1 100"), (2, "feed_a", "dev-1  100"), (3, "feed_b", "dev-1 1.5"), (4, "feed_b", "dev-1"),
         (5, "feed_b", "dev-1 100 x"), (6, "feed_a", "dev-2 100 ")],
        "line_no long, feed string, value string",
    )
    rows = {r.line_no: r for r in parse_keyed_times(lines).collect()}
    assert [rows[i].is_valid for i in range(1, 7)] == [True, False, False, False, True, True]
    assert rows[1].feed == "feed_a" and micros_of(rows[1].ts) == us(100)


def test_late_rows_and_closed_windows(spark):
    events = keyed(spark, [1, 8, 5, 12, 9])
    late = {micros_of(r.ts) // 1_000_000 for r in K.late_rows(events).where("is_late").collect()}
    assert late == {5, 9}
    closed = K.closed_window_rows(events, "10 seconds", 0)
    assert {micros_of(r.ts) // 1_000_000 for r in closed.where("is_late").collect()} == {9}
    counts = {micros_of(r.window_start) // 1_000_000: r.cnt for r in K.count_open_windows(events, "10 seconds", 0).collect()}
    assert counts == {0: 3, 10: 1}


def test_window_updates_with_lateness(spark):
    out = K.window_updates(keyed(spark, [1, 4, 10, 2, 15, 3]), "5 seconds", "5 seconds", "5 seconds")
    got = sorted((micros_of(r.window_start) // 1_000_000, r.cnt, r.is_update) for r in out.collect())
    assert got == [(0, 2, False), (0, 3, True), (10, 1, False), (15, 1, False)]


def test_early_counts(spark):
    out = K.early_counts(keyed(spark, [1, 2, 4]), "5 seconds", "1 second")
    got = sorted((micros_of(r.tick) // 1_000_000, r.cnt, r.is_final) for r in out.collect())
    assert got == [(2, 1, False), (3, 2, False), (4, 2, False), (5, 3, True)]


def test_event_time_timers_merge(spark):
    out = K.timers(keyed(spark, [1, 1, 2]), ["key"], "ts", "10 seconds")
    assert sorted(micros_of(r.fire_ts) // 1_000_000 for r in out.collect()) == [11, 12]


READINGS = "seq long, sensor_id string, ts timestamp, temp double"


def test_rising_alert_cancelled_by_drop(spark):
    df = spark.createDataFrame(
        [(1, "s", at(0), 10.0), (2, "s", at(0.1), 11.0), (3, "s", at(0.6), 11.0), (4, "s", at(1.2), 12.0), (5, "s", at(1.5), 9.0),
         (6, "s", at(1.6), None)],
        READINGS,
    )
    out = stateful.rising_alerts(df, "1 second").collect()
    assert [(micros_of(r.alert_ts), r.armed_seq) for r in out] == [(us(1.1), 2)]


def test_rising_alert_equal_time_reading_cancels(spark):
    df = spark.createDataFrame([(1, "s", at(0), 10.0), (2, "s", at(1), 11.0), (3, "s", at(2), 9.0)], READINGS)
    assert stateful.rising_alerts(df, "1 second").count() == 0


LOGINS = "seq long, user_id string, ip string, event_type string, ts timestamp"


def logins(spark, rows):
    return spark.createDataFrame([(i, "u1", ip, t, at(s)) for i, (ip, t, s) in enumerate(rows)], LOGINS)


def test_consecutive_failures_overlap(spark):
    df = logins(spark, [("10.0.0.102", "fail", 1), ("10.0.0.103", "fail", 2), ("10.0.0.104", "fail", 4), ("10.0.0.105", "fail", 5)])
    got = sorted((r.ip1, r.ip2, r.ip3) for r in fail_triples(df).collect())
    assert got == [("10.0.0.102", "10.0.0.103", "10.0.0.104"), ("10.0.0.103", "10.0.0.104", "10.0.0.105")]


def test_consecutive_vs_repeated_failures(spark):
    df = logins(spark, [("a", "fail", 1), ("b", "success", 2), ("c", "fail", 3), ("d", "fail", 4)])
    assert fail_triples(df).count() == 0
    got = [(r.ip1, r.ip2, r.ip3) for r in fail_triples(df.where("event_type = 'fail'")).collect()]
    assert got == [("a", "c", "d")]


def test_failure_limit_is_exclusive(spark):
    df = logins(spark, [("a", "fail", 1), (None, "fail", 2), ("c", "fail", 6)])
    assert fail_triples(df).count() == 0
    df = logins(spark, [("a", "fail", 1), (None, "fail", 2), ("c", "fail", 5.999)])
    assert [r.ip2 for r in fail_triples(df).collect()] == [None]


def test_failure_bursts(spark):
    df = logins(spark, [("a", "fail", 1), ("b", "fail", 2), ("c", "fail", 4), ("d", "fail", 5)])
    out = stateful.failure_bursts(df).collect()
    assert [(micros_of(r.alert_ts), micros_of(r.first_ts), r.n_events) for r in out] == [(us(6), us(1), 4)]
    df = logins(spark, [("a", "fail", 1), ("b", "fail", 2), ("c", "success", 3), ("d", "fail", 4)])
    assert stateful.failure_bursts(df).count() == 0


ORDERS = "seq long, order_id string, event_type string, ts timestamp"


def test_order_timeout_and_status(spark):
    df = spark.createDataFrame([(1, "00001", "create", at(1)), (2, "00002", "create", at(2)), (3, "00001", "pay", at(4))], ORDERS)
    got = sorted((r.order_id, r.status, micros_of(r.event_ts)) for r in classify_orders(df).collect())
    assert got == [("00001", "paid", us(4)), ("00002", "timeout", us(7))]
    df = spark.createDataFrame([(1, "o", "create", at(1)), (2, "o", "pay", at(7))], ORDERS)
    assert [(r.status, micros_of(r.event_ts)) for r in classify_orders(df).collect()] == [("timeout", us(6))]
    got = sorted((micros_of(r.event_ts), r.status) for r in stateful.order_status(df).collect())
    assert got == [(us(6), "unpaid"), (us(7), "paid")]


def test_order_discarded_and_stuck_state(spark):
    df = spark.createDataFrame([(1, "o", "create", at(1)), (2, "o", "modify", at(2)), (3, "o", "pay", at(3))], ORDERS)
    assert classify_orders(df).count() == 0
    df = spark.createDataFrame(
        [(1, "o", "pay", at(1)), (2, "o", "create", at(10)), (3, "o", "create", at(20))], ORDERS
    )
    got = sorted((r.status, r.seq) for r in stateful.order_status(df).collect())
    assert got == [("paid", 1)]


def test_reconcile_one_to_one(spark):
    left = spark.createDataFrame([("order_1", 1, at(1)), ("order_2", 2, at(2)), ("order_4", 3, at(1))], "order_id string, seq long, ts timestamp")
    right = spark.createDataFrame(
        [("order_1", 1, at(4), "card"), ("order_3", 2, at(5), None), ("order_4", 3, at(7), "bank")],
        "order_id string, seq long, ts timestamp, channel string",
    )
    got = sorted((r.order_id, r.status) for r in stateful.reconcile(left, right, "order_id", "5 seconds").collect())
    assert got == [("order_1", "matched"), ("order_2", "left_only"), ("order_3", "right_only"), ("order_4", "left_only"), ("order_4", "right_only")]


def test_smoke_level_as_of(spark):
    readings = spark.createDataFrame(
        [(1, "s", at(1), 5.0), (2, "s", at(3), 5.0), (3, "s", at(3.5), -1.0), (4, "s", at(5), 5.0), (5, "s", at(2), None)], READINGS
    )
    smoke = spark.createDataFrame([(at(2), "HIGH"), (at(4), "LOW")], "ts timestamp, level string")
    out = joins.asof_match(readings.where("temp > 0"), smoke, F.col("level") == "HIGH").collect()
    assert [r.seq for r in out] == [2]


def test_gate_does_not_extend(spark):
    readings = spark.createDataFrame([(1, "s", at(1), 1.0), (2, "s", at(9), 1.0), (3, "s", at(12), 1.0), (4, "s", at(0), None)], READINGS)
    switches = spark.createDataFrame(
        [(1, "s", 10000, at(0)), (2, "s", 10000, at(5)), (3, "s", None, at(11))], "seq long, sensor_id string, duration_ms long, ts timestamp"
    )
    assert sorted(r.seq for r in joins.gate(readings, switches, ["sensor_id"]).collect()) == [1, 2, 4]


def test_interval_and_window_joins(spark):
    left = spark.createDataFrame([("u", 1, at(600)), ("u", 2, at(960))], "user_id string, l_seq long, l_ts timestamp")
    right = spark.createDataFrame([("u", 1, at(300)), ("u", 2, at(360))], "user_id string, r_seq long, r_ts timestamp")
    out = joins.interval_join(left, right, ["user_id"], "-10 minutes", 0, left_ts="l_ts", right_ts="r_ts")
    assert sorted((r.l_seq, r.r_seq) for r in out.collect()) == [(1, 1), (1, 2), (2, 2)]
    l2 = spark.createDataFrame([("a", 1, at(1)), ("b", 2, at(2)), ("a", 3, at(1)), ("b", 4, at(2))], "key string, l string, ts timestamp".replace("l string", "l long"))
    r2 = spark.createDataFrame([("a", 5, at(3)), ("b", 6, at(3)), ("a", 7, at(4)), ("b", 8, at(4))], "key string, r long, ts timestamp")
    assert joins.window_join(l2, r2.withColumnRenamed("ts", "ts"), ["key"], "5 seconds", ts="ts").count() == 8


def test_window_high_low_negative_values(spark):
    df = spark.createDataFrame([(1, "s", at(1), -3.0), (2, "s", at(2), -1.0), (3, "t", at(1), 4.0)], READINGS)
    out = window_aggregate(df, ["sensor_id"], "5 seconds", [F.min("temp").alias("low"), F.max("temp").alias("high")])
    assert sorted((r.sensor_id, r.low, r.high) for r in out.collect()) == [("s", -3.0, -1.0), ("t", 4.0, 4.0)]


def test_top_n_ties_by_item(spark):
    df = spark.createDataFrame([("b", at(100)), ("a", at(200))], "item_id string, ts timestamp")
    counts = sliding_count(df, ["item_id"], "1 hour", "5 minutes")
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id")], 3)
    first = ranked.where(F.col("window_start") == at(0)).orderBy("rnk").collect()
    assert [(r.item_id, r.rnk) for r in first] == [("a", 1), ("b", 2)]
    assert counts.groupBy("item_id").count().orderBy("item_id").collect()[0]["count"] == 12


def test_top_k_repeated_maximum(spark):
    df = spark.createDataFrame([("s", 7.0), ("s", 7.0), ("s", 3.0), ("t", None), ("u", 1.0)], "sensor_id string, temp double")
    got = sorted(tuple(r) for r in top_k_values(df, ["sensor_id"], "temp", 2).collect())
    assert got == [("s", 7.0, 1), ("s", 7.0, 2), ("u", 1.0, 1)]


def test_followed_within_boundary(spark):
    df = spark.createDataFrame([(1, "o", "create", at(1)), (2, "o", "pay", at(6))], ORDERS)
    out = followed_within(df, ["order_id"], F.col("event_type") == "create", F.col("event_type") == "pay", "5 seconds", ["event_type"])
    assert [r.status for r in out.collect()] == ["timeout"]


def test_consecutive_matches_across_time_buckets(spark):
    df = logins(spark, [("a", "fail", 3599), ("b", "fail", 3600), ("c", "fail", 3602)])
    m = consecutive_matches(df, ["user_id"], F.col("event_type") == "fail", 3, "5 seconds", ["ip", "event_type"])
    assert m.count() == 1


@pytest.mark.parametrize("sep", [" ", "#"])
def test_tokens_rejoin_to_line(spark, sep):
    from eventide.plans.text import tokens

    values = ["a b", "", sep * 3, sep + "x", "x" + sep + sep + "y" + sep, "\U0001F600"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_no long, value string")
    got = {}
    for r in tokens(lines, sep).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.token))
    for i, v in enumerate(values):
        toks = [t for _, t in sorted(got.get(i, []))]
        assert sep.join(toks) == v.rstrip(sep)

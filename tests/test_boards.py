"""Boards over inputs that come in several files, in any order, with a stop in between."""

import json
import os
import random
import re
import tempfile
import time

import pytest

from eventide.plans import boards
from tests.compare import assert_same, duck, spark_rows
from tests.helpers import at
from tests.test_streaming import _split


def _write_lines(folder, name, values):
    """Files appear whole, as a stream expects."""
    path = os.path.join(folder, name)
    with open(path + ".tmp", "w", newline="") as f:
        f.writelines(v + "\n" for v in values)
    os.makedirs(folder + "/lines", exist_ok=True)
    os.rename(path + ".tmp", os.path.join(folder, "lines", name))


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]], ids=["in order", "shuffled"])
def test_traffic_board_over_text_files(spark, sf001, order):
    root = tempfile.mkdtemp(prefix="board-test-")
    values = duck(sf001, "SELECT value FROM behavior_lines ORDER BY line_no")["value"].tolist()
    size = len(values) // 4 + 1
    for n, k in enumerate(order):
        _write_lines(root, f"{n}.txt", values[k * size : (k + 1) * size])
        if n in (1, 3):
            boards.start_traffic_board(spark, root + "/lines", root + "/job", max_files_per_trigger=1, until_caught_up=True)
    assert_same(boards.traffic_board(spark, root + "/job"), sf001, boards.TRAFFIC_BOARD_SQL)


def test_traffic_board_runs_until_stopped(spark):
    """Made-up lines: the hour stays open until a later one has a view; a late line still counts."""
    root = tempfile.mkdtemp(prefix="board-test-")
    _write_lines(root, "a.txt", ["1,5,7,pv,10", "1,5,7,pv,20\r", "2,5,7,pv,30", "2,5,7,buy,9000", ""])
    query = boards.start_traffic_board(spark, root + "/lines", root + "/job", every="0 seconds")
    query.processAllAvailable()
    rows = lambda: [tuple(r) for r in boards.traffic_board(spark, root + "/job").orderBy("window_start").select("pv", "uv", "is_open").collect()]
    assert rows() == [(2, 2, True)]
    _write_lines(root, "b.txt", ["1,5,7,pv,4000", "3,5,7,pv,40", "1,5,7,pv,50"])
    query.processAllAvailable()
    assert rows() == [(4, 3, False), (1, 1, True)]
    query.stop()


def test_a_repeated_batch_changes_no_hour(spark):
    root = tempfile.mkdtemp(prefix="board-test-")
    handler = boards.HourlyTraffic(spark, root)
    batches = [[(1, 1, 0), (1, 0, 1)], [(2, 1, 1), (1, 1, 0)]]
    for batch_id in (0, 0, 1, 1):
        handler(spark.createDataFrame(batches[batch_id], "hour long, pv int, uv int"), batch_id)
    assert spark_rows(handler.board.read()) == [(2, 1, False, 1), (1, 1, True, 2)] or spark_rows(handler.board.read()) == [(1, 1, True, 2), (2, 1, False, 1)]


class RecordingStore:
    """A DB-API-shaped connection, made up for the test: it keeps each committed transaction in a file."""

    def __init__(self, folder):
        self.folder, self.pending, self.found = folder, [], None

    def cursor(self):
        return self

    def execute(self, sql, values):
        assert "applied_batches" in sql
        ids = [rows[0][1] for t in self.transactions() for s, rows in t if "applied_batches" in s and rows[0][0] == values[0]]
        self.found = (max(ids),) if ids else None

    def fetchone(self):
        return self.found

    def executemany(self, sql, rows):
        self.pending.append([sql, [[str(v) if hasattr(v, "year") else v for v in r] for r in rows]])

    def transactions(self):
        return [json.load(open(os.path.join(self.folder, f))) for f in sorted(os.listdir(self.folder)) if f.endswith(".json")]

    def commit(self):
        path = os.path.join(self.folder, f"{time.time_ns()}-{id(self)}")
        with open(path, "w") as f:
            json.dump(self.pending, f)
        os.rename(path, path + ".json")
        self.pending = []

    def close(self):
        pass


def test_order_board_resumes_and_writes_each_batch_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="board-test-")
    store = tempfile.mkdtemp(prefix="board-store-")
    for upto in (1, 3):
        for table in ("order_events", "pay_receipts"):
            _split(sf001, table, "seq", 3, upto, root, f"{table}.parquet")
        out = boards.live_order_board(spark, root, folder=root + "/job", max_files_per_trigger=1, connect=lambda: RecordingStore(store))
    assert_same(out, sf001, boards.LIVE_ORDER_BOARD_SQL)

    written = {}
    for transaction in RecordingStore(store).transactions():
        for sql, rows in transaction:
            written |= {r[0]: r for r in rows if re.match("MERGE INTO order_board", sql)}
    assert len(written) == out.count()


def test_upserted_batch_is_skipped_when_it_comes_again(spark):
    from eventide.sources.sinks import upsert_batch

    store = tempfile.mkdtemp(prefix="board-store-")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, v long")
    counts = []
    for batch_id in (4, 4, 5, 4):
        upsert_batch(rows, batch_id, lambda: RecordingStore(store), "t", ["k"], ["v"], writers=3)
        counts.append(len(RecordingStore(store).transactions()))
    assert counts == [3, 3, 6, 6]


def test_order_board_rules(spark):
    """Made-up events: times stand alone, ties of receipts go to the smaller seq, a NULL channel counts."""
    root = tempfile.mkdtemp(prefix="board-test-")
    events = [(1, "a", "pay", at(9)), (2, "a", "create", at(10)), (3, "a", "pay", at(8)), (4, "b", "modify", at(1)), (5, "b", "receipt", at(1))]
    receipts = [(7, "a", "card", at(5)), (6, "a", None, at(5)), (8, "c", "bank", at(3)), (9, "c", "card", at(4))]
    spark.createDataFrame(events, "seq long, order_id string, event_type string, ts timestamp").write.parquet(root + "/order_events.parquet")
    spark.createDataFrame(receipts, "seq long, order_id string, channel string, ts timestamp").write.parquet(root + "/pay_receipts.parquet")
    got = {r.order_id: r for r in boards.live_order_board(spark, root).selectExpr("order_id", "unix_seconds(created_ts) c", "unix_seconds(paid_ts) p", "unix_seconds(receipt_ts) r", "channel").collect()}
    assert [tuple(got[k])[1:] for k in "abc"] == [(10, 8, 5, None), (None, None, None, None), (None, None, 3, "bank")]


def test_sensor_board_resumes(spark, sf001):
    """Three streams in parts, with a stop after the first."""
    root = tempfile.mkdtemp(prefix="board-test-")
    for upto in (1, 3):
        for table, order in (("sensor_readings", "seq"), ("sensor_switches", "seq"), ("smoke_levels", "epoch_ms(ts)")):
            _split(sf001, table, order, 3, upto, root, f"{table}.parquet")
        out = boards.live_sensor_board(spark, root, folder=root + "/job", max_files_per_trigger=1)
    assert_same(out, sf001, boards.LIVE_SENSOR_BOARD_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_late_controls_correct_the_board(spark, seed):
    """Made-up rows in any order: the board equals the one that a single batch gives, and repeats change nothing."""
    rng = random.Random(seed)
    rows = [("reading", n, rng.choice("ab"), at(rng.randrange(200)), rng.choice([None, -1.0, 50.0]), None, None) for n in range(60)]
    rows += [("switch", n, rng.choice("abc"), at(rng.randrange(200)), None, rng.choice([None, 5_000, 30_000]), None) for n in range(100, 112)]
    rows += [("smoke", None, None, at(t), None, None, rng.choice(["HIGH", "LOW"])) for t in rng.sample(range(200), 6)]
    rng.shuffle(rows)
    schema = "kind string, seq long, sensor_id string, ts timestamp, temp double, duration_ms long, level string"
    found = []
    for cuts in ([0, 78], [0, 20, 45, 78]):
        root = tempfile.mkdtemp(prefix="board-test-")
        handler = boards.SensorStatus(spark, root, slot="20 seconds")
        for batch_id, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(1 + (batch_id == 1)):
                handler(spark.createDataFrame(rows[a:b], schema), batch_id)
        found.append(spark_rows(boards.sensor_board(spark, root)))
    assert found[0] == found[1] and sum(r[1] for r in found[0]) == 60

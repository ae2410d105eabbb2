"""Live joins and timers over tables that come in several files, with a stop in between."""

import random
import tempfile

import pytest

from eventide.plans import behavior
from eventide.streaming.feeds import FeedWindows
from eventide.streaming.ledger import BatchLedger
from eventide.streaming.timers import settled_bursts
from tests.helpers import at, us
from tests.test_streaming import _split


def _resumed(spark, job, data_dir, table, parts, stop, order="seq"):
    root = tempfile.mkdtemp(prefix="live-test-")
    for upto in (stop, parts):
        _split(data_dir, table, order, parts, upto, root, f"{table}.parquet")
        out = job(spark, root, folder=root + "/job", max_files_per_trigger=1)
    return out, root + "/job"


def test_settling_in_steps_equals_settling_at_once():
    """Invented rows settle to the same alerts however often the timer comes."""
    rng = random.Random(4)
    for _ in range(300):
        rows = [(n, us(rng.randrange(40)), rng.choice(["fail", "fail", "logout", "success"])) for n in range(rng.randrange(1, 25))]
        whole, left = settled_bursts(rows, us(1000), us(5), "success", 2)
        assert left == []
        waiting, alerts = [], []
        for until in sorted(rng.sample(range(60), 5)) + [1000]:
            waiting += [r for r in rows if r[1] <= us(until + 3)]
            rows = [r for r in rows if r[1] > us(until + 3)]
            more, waiting = settled_bursts(waiting, us(until), us(5), "success", 2)
            alerts += more
        assert alerts == whole


def test_a_slow_feed_holds_windows_open(spark):
    """Made-up lines: feed a is a minute ahead, but only feed b's progress closes windows."""
    root = tempfile.mkdtemp(prefix="live-test-")
    handler = FeedWindows(BatchLedger(spark, root), ["a", "b"], "10 seconds")
    batches = [[(1, "a", 3), (2, "a", 60)], [(3, "b", 4), (4, "a", 5)], [(5, "b", 12), (6, "a", 6), (7, "b", 13)]]
    seen = []
    for batch_id, lines in enumerate(batches):
        handler(spark.createDataFrame([(n, feed, "k", at(s)) for n, feed, s in lines], "line_no long, feed string, key string, ts timestamp"), batch_id)
        seen.append([(r["start_us"], r["n0"], r["n1"]) for r in handler.published().collect()])
    assert seen == [[], [], [(0, 2, 1)]]
    assert [r["line_no"] for r in spark.read.parquet(root + "/late").collect()] == [6]
    handler.flush()
    assert sorted((r["start_us"] // 1_000_000, r["n0"], r["n1"]) for r in handler.published().collect()) == [(0, 2, 1), (10, 0, 2), (60, 1, 0)]

"""Abandoned carts and account lockouts: whole tables, cut streams with a stop in between, and small invented cases."""

import random
import tempfile

import pytest
from eventide.streaming.ledger import BatchLedger
from eventide.streaming.settled import LOCK_SCHEMA, AccountLockouts
from tests.helpers import at, micros_of, us


def lockouts(rows, limit=5, lock=900, delay=5):
    """(user, locked_at, refused, refused successes) of rows (seq, user, event_type, micros), row by row."""
    users, newest, late = {}, None, []
    for seq, user, kind, t in sorted(rows):
        if newest is not None and t < newest - us(delay):
            late.append(seq)
        else:
            users.setdefault(user, []).append((t, seq, kind))
        newest = t if newest is None else max(newest, t)
    found = []
    for user, events in users.items():
        recent, current = [], None
        for t, _, kind in sorted(events):
            if current and t < current[1] + us(lock):
                current[2] += 1
                current[3] += kind == "success"
                recent.append(None)
                continue
            recent.append(t if kind == "fail" else None)
            last = recent[-3:]
            if len(last) == 3 and None not in last and t - last[0] < us(limit):
                current = [user, t, 0, 0]
                found.append(current)
    return sorted(map(tuple, found)), late


def as_rows(df):
    return sorted((r.user_id, micros_of(r.locked_at), r.refused, r.refused_successes) for r in df.collect())


def test_lockouts_however_batches_fall(spark):
    """Invented logins of two users who fail most of the time, so that locks follow each other."""
    rng = random.Random(5)
    for _ in range(2):
        rows = [(n, rng.choice("ab"), rng.choice(["fail"] * 5 + ["success", "FAIL"]), us(n // 3 + rng.randrange(-7, 4))) for n in range(160)]
        handler = AccountLockouts(BatchLedger(spark, tempfile.mkdtemp(prefix="settled-test-")), lock="20 seconds")
        cuts = [0, *sorted(rng.sample(range(1, 160), 2)), 160]
        for batch_id, (a, b) in enumerate(zip(cuts, cuts[1:])):
            batch = [(n, u, None, kind, at(t / 1_000_000)) for n, u, kind, t in rows[a:b]]
            handler(spark.createDataFrame(batch, "seq long, user_id string, ip string, event_type string, ts timestamp"), batch_id)
        handler.flush()
        got = [(r.user_id, r.locked_us, r.refused, r.refused_successes) for r in handler.ledger.read("output", LOCK_SCHEMA).collect()]
        expected, late = lockouts(rows, lock=20)
        assert sorted(got) == expected
        assert sorted(r.seq for r in handler.late().collect()) == late

"""Plain-Python models of the sequential jobs, row by row, for comparison with the Spark jobs."""

from __future__ import annotations

from collections import defaultdict

US = 1_000_000


def _by_key(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    return groups


def rising_alerts(rows, duration_us=US):
    """rows: dicts with sensor_id, seq, t (micros), temp."""
    out = set()
    for k, g in _by_key([r for r in rows if r["temp"] is not None], "sensor_id").items():
        g.sort(key=lambda r: (r["t"], r["seq"]))
        prev = timer = armer = None
        for r in g:
            if timer is not None and r["t"] > timer:
                out.add((k, timer, armer))
                timer = None
            if prev is not None:
                if r["temp"] >= prev:
                    if timer is None:
                        timer, armer = r["t"] + duration_us, r["seq"]
                else:
                    timer = None
            prev = r["temp"]
        if timer is not None:
            out.add((k, timer, armer))
    return out


def failure_bursts(rows, horizon_us=5 * US, min_count=2):
    """rows: dicts with user_id, seq, t, event_type."""
    out = []
    for k, g in _by_key(rows, "user_id").items():
        g.sort(key=lambda r: (r["t"], r["seq"]))
        deadline = first = None
        n = 0
        for r in g:
            if deadline is not None and r["t"] > deadline:
                if n > min_count:
                    out.append((k, deadline, first, n))
                deadline, n = None, 0
            if r["event_type"] == "success":
                deadline, n = None, 0
            else:
                if deadline is None:
                    deadline, first = r["t"] + horizon_us, r["t"]
                n += 1
        if deadline is not None and n > min_count:
            out.append((k, deadline, first, n))
    return sorted(out)


def order_status(rows, timeout_us=5 * US):
    """rows: dicts with order_id, seq, t, event_type; returns (order_id, status, seq, event_t)."""
    out = []
    for k, g in _by_key(rows, "order_id").items():
        g.sort(key=lambda r: (r["t"], r["seq"]))
        state, deadline, create = None, None, None
        for r in g:
            if deadline is not None and r["t"] > deadline:
                if state == "create":
                    out.append((k, "unpaid", create, deadline))
                state, deadline = None, None
            if r["event_type"] == "create":
                if state is None:
                    state, deadline, create = "create", r["t"] + timeout_us, r["seq"]
            else:
                out.append((k, "paid", r["seq"], r["t"]))
                state = "other"
        if deadline is not None and state == "create":
            out.append((k, "unpaid", create, deadline))
    return sorted(out)


def reconcile(left, right, tol_us=5 * US):
    """left: dicts order_id, seq, t; right: dicts order_id, seq, t, channel."""
    rows = [dict(r, side=0, channel=None) for r in left] + [dict(r, side=1) for r in right]
    out = []
    for k, g in _by_key(rows, "order_id").items():
        g.sort(key=lambda r: (r["t"], r["side"], r["seq"]))
        pending = {0: None, 1: None}

        def unmatched(side, p):
            if side == 0:
                return (k, "left_only", p["seq"], p["t"], None, None, None)
            return (k, "right_only", None, None, p["seq"], p["t"], p["channel"])

        for r in g:
            for side in (0, 1):
                p = pending[side]
                if p is not None and r["t"] > p["t"] + tol_us:
                    out.append(unmatched(side, p))
                    pending[side] = None
            me, other = r["side"], 1 - r["side"]
            if pending[other] is not None:
                lft, rgt = (r, pending[other]) if me == 0 else (pending[other], r)
                out.append((k, "matched", lft["seq"], lft["t"], rgt["seq"], rgt["t"], rgt["channel"]))
                pending[other] = None
            else:
                if pending[me] is not None:
                    out.append(unmatched(me, pending[me]))
                pending[me] = r
        for side in (0, 1):
            if pending[side] is not None:
                out.append(unmatched(side, pending[side]))
    return sorted(out, key=lambda x: tuple((v is None, v if v is not None else 0) if not isinstance(v, str) else (False, v) for v in x))

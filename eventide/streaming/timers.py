"""Keyed state with event-time timers: rows wait until no earlier one can come, then settle in order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

WAITING = "seq long, ts_us long, event_type string"
BURSTS = "user_id string, alert_us long, first_us long, n_events long"


def settled_bursts(rows: list[tuple], until: int, horizon: int, reset: str, min_count: int) -> tuple[list[tuple], list[tuple]]:
    """Alerts (deadline, first, count) of episodes that ended by ``until``, and the rows that may still matter.

    ``rows`` (seq, ts_us, event_type) are one key's, in any order. A row that isn't ``reset`` opens an
    episode of length ``horizon``; a ``reset`` row ends it silently; more than ``min_count`` rows at its end alert.
    """
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    alerts, start = [], 0
    while start < len(rows):
        first = rows[start][1]
        if rows[start][2] == reset:
            if first > until:
                break
            start += 1
            continue
        end = start
        while end < len(rows) and rows[end][1] <= first + horizon and rows[end][2] != reset:
            end += 1
        ended_early = end < len(rows) and rows[end][1] <= first + horizon
        if (rows[end][1] if ended_early else first + horizon) > until:
            break
        if not ended_early and end - start > min_count:
            alerts.append((first + horizon, first, end - start))
        start = end
    return alerts, rows[start:]


class BurstAlerts(StatefulProcessor):
    """Rows (user_id, seq, ts, event_type) to alerts; a user's state holds the rows of unsettled episodes only."""

    def __init__(self, horizon: int, reset: str, min_count: int):
        self.rule = horizon, reset, min_count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", WAITING)

    def _wait(self, earliest_us: int) -> None:
        """Look again once the first waiting episode has ended."""
        self.handle.registerTimer((earliest_us + self.rule[0]) // 1000 + 1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            times = batch["ts"].astype("datetime64[us]").astype("int64")
            self.waiting.appendList(list(zip(batch["seq"].tolist(), times.tolist(), batch["event_type"].tolist())))
            self._wait(int(times.min()))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        alerts, left = settled_bursts(list(self.waiting.get()), until, *self.rule)
        if left:
            self.waiting.put(left)
            self._wait(left[0][1])
        else:
            self.waiting.clear()
        if alerts:
            yield pd.DataFrame([(key[0], *a) for a in alerts], columns=["user_id", "alert_us", "first_us", "n_events"])

    def close(self) -> None:
        pass

"""Small frames built by the tests, with times given in seconds since the epoch."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=round(seconds * 1_000_000))


def us(seconds: float) -> int:
    return round(seconds * 1_000_000)


def micros_of(row_value) -> int:
    return round((row_value.replace(tzinfo=UTC) if row_value.tzinfo is None else row_value).timestamp() * 1_000_000)

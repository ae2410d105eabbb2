"""Time expressions: epoch-aligned windows computed on microseconds, independent of session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"ms": 1_000, "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
          "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
          "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
          "day": 86_400_000_000, "days": 86_400_000_000}


def micros(duration: str | int) -> int:
    """Duration like '5 seconds', '1 hour' or '500 ms' (or an int of microseconds) in microseconds."""
    if isinstance(duration, int):
        return duration
    num, unit = duration.strip().split()
    return int(float(num) * _UNITS[unit.lower()])


def bucket_index(ts: Column, length: str | int) -> Column:
    """Epoch-aligned bucket number of ``ts`` for buckets of ``length``."""
    us = F.unix_micros(ts)
    step = F.lit(micros(length))
    return ((us - F.pmod(us, step)) / step).cast("bigint")

"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "behavior_lines", "access_log_lines", "sensor_readings", "smoke_levels", "sensor_switches", "login_events",
    "order_events", "pay_receipts", "app_marketing", "text_lines", "keyed_time_lines",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)) and not isinstance(v, str):
        return tuple(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=_order)


def _order(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def spark_rows(sdf, columns=None):
    columns = columns or sdf.columns
    data = [tuple(r[c] for c in columns) for r in sdf.select(*columns).collect()]
    pdf = pd.DataFrame(data, columns=columns, dtype=object)
    return rows(pdf, columns)


def assert_same(sdf, data_dir: str, sql: str, columns=None):
    columns = columns or sdf.columns
    expected = duck(data_dir, sql)
    got = spark_rows(sdf, columns)
    exp = rows(expected.astype(object).where(expected.notna(), None), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference: {g} != {e}"

"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits) + 0.0
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols, digits: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c], digits) for c in cols))
    return out


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    g, w = collections.Counter(got), collections.Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}, extra e.g. {list(extra)[:2]}"
    )

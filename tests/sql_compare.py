"""Compare a Spark result with a DuckDB statement over the same export tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np

import duckdb
import pandas as pd

TABLES = ("bookings", "booking_updates", "lessons", "relationship", "subjects")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def normalise(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if v is pd.NaT:
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if hasattr(v, "item"):
        return normalise(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(normalise(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is not None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    if ordered:
        g = [tuple(normalise(v) for v in r) for r in got.astype(object).itertuples(index=False, name=None)]
        w = [tuple(normalise(v) for v in r) for r in want.astype(object).itertuples(index=False, name=None)]
    else:
        g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
    return len(g)

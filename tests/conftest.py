"""Shared fixtures: one local session and helpers to compare results with SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from hookline.session import build_session
from hookline.sources.tables import PROJECT_TABLES, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("~null",)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return ts.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return round(v, digits) + 0.0 if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf, columns):
    """Rows as (sort key with doubles rounded to 6 places, exact values)."""
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append((tuple(_norm(v, 4) for v in rec), tuple(_norm(v, None) for v in rec)))
    return [exact for _, exact in sorted(out, key=lambda r: repr(r[0]))]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql, columns=None):
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    columns = columns or list(got.columns)
    assert list(exp.columns) == list(got.columns), (list(exp.columns), list(got.columns))
    a, b = rows_of(got, columns), rows_of(exp, columns)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not mismatches, mismatches[:5]

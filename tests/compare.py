"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("price_observations", "listing_feed", "listing_pages", "image_refs", "product_metadata",
          "retailers", "catalog_rules")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return str(v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (x is pd.NaT) else (x.item() if hasattr(x, "item") and not isinstance(x, (pd.Timestamp,)) else x)) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _midpoint(x: float, y: float) -> bool:
    """Values rounded to 2 or 4 places may differ by one unit when the exact
    mean lies on a rounding midpoint."""
    for places in (2, 4):
        unit = 10 ** -places
        if abs(abs(x - y) - unit) < 1e-9 and abs(x * 10 ** places - round(x * 10 ** places)) < 1e-6:
            return True
    return False


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-6):
    expected = con.execute(sql).df()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6) or _midpoint(x, y), (ra, re_)
            else:
                assert x == y, (ra, re_)

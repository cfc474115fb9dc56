"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["monthly_volume", "merchant_registry", "tuning_candidates"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(rows(got, cols), key=_key)
    b = sorted(rows(expected, cols), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                if isinstance(x, dt.datetime) and isinstance(y, dt.date) and not isinstance(y, dt.datetime):
                    x = x.date()
                if isinstance(y, dt.datetime) and isinstance(x, dt.date) and not isinstance(x, dt.datetime):
                    y = y.date()
                assert x == y, (c, ra, rb)

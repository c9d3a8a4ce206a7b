"""Comparison helpers for tests."""

import math
import os

import duckdb
import pandas as pd
import pytest


def scale_dir(data_dir: str, scale: str) -> str:
    """A scale folder of the test tables, or skip when it is absent."""
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


def _cell(x):
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, float):
        return round(x, 9)
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        return _cell(x.item())
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert(None)
        return x.to_pydatetime()
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    return x


def rows(df: pd.DataFrame, cols=None) -> list[tuple]:
    cols = cols or list(df.columns)
    out = [tuple(_cell(v) for v in r) for r in df[cols].astype(object).values.tolist()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, cols=None):
    return rows(df.toPandas(), cols or df.columns)


def duckdb_rows(base: str, sql: str, tables: list[str], cols) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    df = con.execute(sql).df()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert(None)
    return rows(df, cols)

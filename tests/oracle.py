"""Compare a Spark query result with a DuckDB oracle query over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and any(isinstance(v, datetime.date) for v in s):
            out[c] = pd.to_datetime(s)
        elif s.dtype == object and any(isinstance(v, (list, tuple, np.ndarray)) for v in s):
            out[c] = s.map(lambda v: tuple(np.asarray(v).tolist()) if isinstance(v, (list, tuple, np.ndarray)) else None)
    return out


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys: list[str] | None = None, tol: float = 1e-6):
    a, b = _normal(spark_df), _normal(duck_df)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    keys = keys or list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yf = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(xf, yf, rtol=tol, atol=tol, equal_nan=True)
            bad = np.where(~same)[0]
            assert not len(bad), f"column {c}: {len(bad)} values differ, e.g. row {bad[0]}: {xf[bad[0]]} vs {yf[bad[0]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            xs = [v.item() if hasattr(v, "item") else v for v in xs]
            ys = [v.item() if hasattr(v, "item") else v for v in ys]
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if u != v]
            assert not bad, f"column {c}: {len(bad)} values differ, e.g. row {bad[0]}: {xs[bad[0]]!r} vs {ys[bad[0]]!r}"

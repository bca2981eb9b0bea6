"""Compare a Spark job's result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as _dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _scalar(x):
    if x is None or x is pd.NA or (isinstance(x, float) and np.isnan(x)):
        return None
    return x.item() if hasattr(x, "item") else x


def _as_tuple(v):
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    return None


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            first = s.dropna().head(1)
            if len(first) and isinstance(first.iloc[0], (_dt.date, pd.Timestamp)):
                out[c] = s.map(lambda v: None if v is None or pd.isna(v) else pd.Timestamp(v).date().isoformat())
            elif len(first) and isinstance(first.iloc[0], (list, np.ndarray)):
                out[c] = s.map(_as_tuple)
            elif len(first) and not isinstance(first.iloc[0], str):
                try:
                    out[c] = pd.to_numeric(s)
                except (ValueError, TypeError):
                    out[c] = s.astype(str)
        if str(out[c].dtype).startswith("datetime"):
            out[c] = out[c].map(lambda v: None if pd.isna(v) else pd.Timestamp(v).date().isoformat())
        if str(out[c].dtype) in ("Int64", "Int32", "Float64", "Int8", "Int16", "UInt8"):
            out[c] = out[c].astype("float64")
    return out


def _sort_key(df: pd.DataFrame) -> pd.Series:
    parts = []
    for c in df.columns:
        s = df[c]
        if s.dtype == "float64":
            parts.append(s.map(lambda v: "nan" if pd.isna(v) else f"{v:.6g}"))
        else:
            parts.append(s.astype(str))
    return pd.concat(parts, axis=1).agg("|".join, axis=1)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6) -> list[str]:
    """Differences between two results, ignoring row order."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    g, w = _normalise(got), _normalise(want)
    cols = list(g.columns)
    g = g.assign(_k=_sort_key(g)).sort_values("_k", kind="stable").reset_index(drop=True)
    w = w.assign(_k=_sort_key(w)).sort_values("_k", kind="stable").reset_index(drop=True)
    if len(g) != len(w):
        return problems
    for c in cols:
        a, b = g[c], w[c]
        if a.dtype == "float64" or b.dtype == "float64":
            a = pd.to_numeric(a, errors="coerce").astype("float64")
            b = pd.to_numeric(b, errors="coerce").astype("float64")
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy() | (a.isna() & b.isna()).to_numpy()
        if not ok.all():
            i = int(np.argmin(ok))
            problems.append(f"{c}: {int((~ok).sum())} mismatches, e.g. row {i}: {a.iloc[i]!r} vs {b.iloc[i]!r}")
    return problems

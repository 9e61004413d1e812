"""Compare a Spark result with the same definition run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "demand_series", "forecast_points", "quality_rules", "check_runs", "run_findings")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if s.dtype == object:
            df[c] = s.map(_plain)
        elif str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def _plain(v):
    """Lists, arrays, structs (Spark ``Row``) and DuckDB structs (dicts) as comparable tuples."""
    if isinstance(v, dict):
        return tuple(v.values())
    if isinstance(v, tuple) and hasattr(v, "asDict"):
        return tuple(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    return v


def _text(s: pd.Series) -> pd.Series:
    return s.astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})


def _missing(v) -> bool:
    return v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v))


def _close_tuples(u, v) -> bool:
    if _missing(u) or _missing(v):
        return _missing(u) and _missing(v)
    if len(u) != len(v):
        return False
    for p, r in zip(u, v):
        if isinstance(p, float) or isinstance(r, float):
            if not np.isclose(p, r, rtol=1e-9, atol=1e-12):
                return False
        elif p != r:
            return False
    return True


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    """Same rows (as a multiset) and columns; floats equal to a relative 1e-6."""
    got = _norm(spark_df.toPandas())
    want = _norm(expected)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    got = got[list(want.columns)]
    assert len(got) == len(want), (len(got), len(want))
    keys = [c for c in want.columns if got[c].dtype.kind != "f" and not got[c].map(lambda v: isinstance(v, tuple)).any()]
    a = got.sort_values(keys, key=_text).reset_index(drop=True) if keys else got
    b = want.sort_values(keys, key=_text).reset_index(drop=True) if keys else want
    for c in want.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = np.isclose(pd.to_numeric(x, errors="coerce").astype(float), pd.to_numeric(y, errors="coerce").astype(float),
                            rtol=1e-6, atol=1e-9, equal_nan=True)
        elif x.map(lambda v: isinstance(v, tuple)).any() or y.map(lambda v: isinstance(v, tuple)).any():
            ok = np.array([_close_tuples(u, v) for u, v in zip(x, y)])
        else:
            ok = (_text(x) == _text(y)).values
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ, first {a.iloc[int(np.argmin(ok))].to_dict()} vs {b.iloc[int(np.argmin(ok))].to_dict()}"

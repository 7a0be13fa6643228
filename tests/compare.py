"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(series: pd.Series) -> pd.Series:
    if pd.api.types.is_float_dtype(series):
        return series.astype(float)
    if pd.api.types.is_datetime64_any_dtype(series):
        stamps = pd.to_datetime(series, utc=True)
        return stamps.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(series.notna(), None)

    def text(v):
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
            return None
        if isinstance(v, (np.bool_, bool)):
            return str(bool(v))
        if hasattr(v, "isoformat"):
            return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
        if isinstance(v, (np.integer, int)):
            return str(int(v))
        if isinstance(v, (float, np.floating)):
            return repr(float(v))
        return str(v)

    return series.map(text).astype(object)


def frame_of(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: _normal(df[c]) for c in columns})
    floats = [c for c in columns if pd.api.types.is_float_dtype(out[c])]
    for c in columns:
        if c not in floats:
            out[c] = out[c].astype(object).where(out[c].notna(), "\u0000null")
    keys = [out[c].round(6) if c in floats else out[c] for c in columns]
    order = pd.DataFrame({c: k for c, k in zip(columns, keys)}).sort_values(columns, na_position="first").index
    return out.loc[order].reset_index(drop=True)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Both results hold the same multiset of rows (floats within tolerance)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    missing = [c for c in columns if c not in duck_df.columns]
    assert not missing, f"oracle lacks columns {missing}"
    raw = duck_df[columns].copy()
    for c in columns:
        if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(raw[c]):
            got[c] = pd.to_numeric(got[c], errors="raise").astype(float)
            raw[c] = pd.to_numeric(raw[c], errors="raise").astype(float)
    left, right = frame_of(got, columns), frame_of(raw, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    for c in columns:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a):
            x, y = a.to_numpy(float), b.to_numpy(float)
            same = np.isclose(x, y, rtol=rel, atol=abs_, equal_nan=True) | (x == y)
        else:
            same = (a.to_numpy() == b.to_numpy())
        if not same.all():
            bad = np.flatnonzero(~same)[:5]
            raise AssertionError(
                f"column {c} differs in {int((~same).sum())} rows, e.g.\n"
                f"spark:\n{left.iloc[bad]}\noracle:\n{right.iloc[bad]}"
            )

"""Run a DuckDB statement over the input tables and compare it with a Spark result.

Used by the test suite: both sides are brought to pandas, columns are matched by name, rows
are sorted on every column and compared cell by cell, doubles with a small relative
tolerance.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("slot_entries", "shops", "holidays", "stored_targets", "day_notes")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _text(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        col = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(col):
            midnight = (col.dropna() == col.dropna().dt.normalize()).all()
            fmt = "%Y-%m-%d" if midnight else "%Y-%m-%d %H:%M:%S.%f"
            out[c] = col.map(lambda v: None if pd.isna(v) else v.strftime(fmt))
        elif pd.api.types.is_bool_dtype(col):
            out[c] = col.astype(object).map(lambda v: None if v is None or v is pd.NA else bool(v))
        elif pd.api.types.is_numeric_dtype(col):
            out[c] = col.astype(float)
        else:
            out[c] = col.map(_text)
    return out


def compare(spark_df: DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> list[str]:
    """Differences between a Spark result and an expected frame; empty when they agree."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        common = [c for c in expected.columns if c in got.columns]
        got, expected = got[common], expected[common]
    if len(got) != len(expected):
        problems.append(f"rows {len(got)} != {len(expected)}")
    g, e = _normal(got), _normal(expected)
    if not len(g.columns) or len(g) != len(e):
        return problems
    key = list(g.columns)
    g = g.sort_values(key, na_position="first", kind="stable").reset_index(drop=True)
    e = e.sort_values(key, na_position="first", kind="stable").reset_index(drop=True)
    for c in key:
        a, b = g[c], e[c]
        if a.dtype == float and b.dtype == float:
            both_nan = a.isna() & b.isna()
            close = np.isclose(a.fillna(0), b.fillna(0), rtol=rtol, atol=1e-9) & (a.isna() == b.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            problems.append(f"{c}: {int(bad.sum())} cells differ, first at row {i}: "
                            f"{g.iloc[i].to_dict()} vs {e.iloc[i].to_dict()}")
    return problems

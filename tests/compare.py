"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[ns]").astype("int64").where(s.notna(), None)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        out[c] = s.astype(object).where(s.notna(), None)
    return out


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    norm = _normalise(pdf, columns)
    as_tuples = [tuple(None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in r) for r in norm.itertuples(index=False)]
    return sorted(as_tuples, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    columns = list(spark_df.columns)
    assert list(want.columns) == columns, f"columns differ: {list(want.columns)} vs {columns}"
    g, w = rows(got, columns), rows(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs SQL {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"

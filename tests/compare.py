"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from mercato.plans.reference_sql import AUDIT_COLUMNS, reference_sql
from mercato.sources.schemas import SOURCE_TABLES


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _normal(v.item())
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, drop=AUDIT_COLUMNS) -> list[tuple]:
    cols = [c for c in pdf.columns if c not in drop]
    out = [tuple(_normal(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, source_dir: str, name: str, sql: str | None = None, drop=AUDIT_COLUMNS):
    expected = duckdb_result(source_dir, sql or reference_sql(name))
    got = spark_df.toPandas()
    assert [c for c in got.columns if c not in drop] == [c for c in expected.columns if c not in drop], name
    g, e = rows_of(got, drop), rows_of(expected, drop)
    assert len(g) == len(e), f"{name}: {len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (name, a, b)
            else:
                assert x == y, (name, a, b)

"""Typed copies of the raw extracts and a count of the values that failed to parse.

Timestamp text becomes ``timestamp_ntz`` (see :mod:`mercato.functions.timeparse`)
and NaN in double columns becomes NULL.  Parse outcomes are counted with an
``Observation`` on the same pass that writes the typed copy, so the table is
scanned once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.numeric import count_if, nan_to_null
from mercato.functions.timeparse import parse_failed, parse_timestamp
from mercato.sources.schemas import TIMESTAMP_COLUMNS

REPORT_SCHEMA = "table_name string, column_name string, rows bigint, null_input bigint, failures bigint"


def parsed_columns(df: DataFrame, table: str) -> list[tuple[str, str]]:
    """(column, kind) for the columns that get parsed: 'timestamp' text or 'double'."""
    ts = set(TIMESTAMP_COLUMNS.get(table, ()))
    out = []
    for f in df.schema.fields:
        if f.name in ts:
            out.append((f.name, "timestamp"))
        elif isinstance(f.dataType, T.DoubleType):
            out.append((f.name, "double"))
    return out


def typed_copy(df: DataFrame, table: str) -> DataFrame:
    """The table with timestamp text parsed and NaN turned into NULL, columns in place."""
    kinds = dict(parsed_columns(df, table))
    cols: list[Column] = []
    for name in df.columns:
        kind = kinds.get(name)
        if kind == "timestamp":
            cols.append(parse_timestamp(name).alias(name))
        elif kind == "double":
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def parse_metrics(df: DataFrame, table: str) -> list[Column]:
    """Aggregates counting rows, NULL input and failures per parsed column."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    for name, kind in parsed_columns(df, table):
        c = F.col(name)
        failed = parse_failed(c) if kind == "timestamp" else F.coalesce(F.isnan(c), F.lit(False))
        exprs += [count_if(c.isNull()).alias(f"{name}__null"), count_if(failed).alias(f"{name}__fail")]
    return exprs


def write_typed(df: DataFrame, table: str, path: str) -> list[tuple]:
    """Write the typed copy of ``df`` to ``path`` (replacing it) and return its parse report rows."""
    obs = Observation(f"parse_{table}_{uuid.uuid4().hex}")
    observed = df.observe(obs, *parse_metrics(df, table))
    typed_copy(observed, table).write.mode("overwrite").parquet(path)
    m = obs.get
    return [
        (table, name, m["rows"], m[f"{name}__null"], m[f"{name}__fail"]) for name, _ in parsed_columns(df, table)
    ]


def parse_report(df: DataFrame, table: str) -> DataFrame:
    """Parse report of one table without writing: rows, NULL input and failures per parsed column."""
    cols = parsed_columns(df, table)
    if not cols:
        return None
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__null").alias("null_input"),
            F.col(f"{name}__fail").alias("failures"),
        )
        for name, _ in cols
    ]
    return df.agg(*parse_metrics(df, table)).select(
        F.lit(table).alias("table_name"), "rows", F.inline(F.array(*structs))
    ).select("table_name", "column_name", "rows", "null_input", "failures")

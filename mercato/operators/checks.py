"""Declarative data checks on source tables.

A check passes when it finds no offending row.  Not-null and accepted-value
checks of one table share one scan and one aggregate; each uniqueness check is
one grouped count.  Foreign-key checks are anti-joins of counted child values against the
distinct parent keys.  Results are small DataFrames, one row per rule or finding.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.numeric import count_if, literal, quote


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN is a value, not NULL)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact, case-sensitive), with row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_key_values(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Every key value that repeats in a column declared unique, with its number of rows."""
    return _union(
        unique(tables[t], c).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("key_value"),
            "occurrences",
        )
        for t, c in keys
    )


def unaccepted_values(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, Sequence[str]]]) -> DataFrame:
    """Values outside their accepted lists, per (table, column, value), with row counts."""
    return _union(
        accepted_values(tables[t], c, vals).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
            "rows",
        )
        for t, c, vals in rules
    )


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with the number of child rows holding each."""
    counts = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_key"))
        .agg(F.count(F.lit(1)).cast("long").alias("child_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return counts.join(parents, "_key", "left_anti")


def orphan_foreign_keys(
    tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Foreign-key values without a parent row, per relationship."""
    return _union(
        orphans(tables[ct], cc, tables[pt], pc).select(
            F.lit(ct).alias("child_table"),
            F.lit(cc).alias("child_column"),
            F.col("_key").cast("string").alias("orphan_value"),
            "child_rows",
        )
        for ct, cc, pt, pc in relationships
    )


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def _result_sql(table: str, column: str, check: str, failures: str) -> str:
    return (
        f"named_struct('table_name', {literal(table)}, 'column_name', {literal(column)}, "
        f"'check_name', {literal(check)}, 'failures', CAST({failures} AS BIGINT))"
    )


def _rule_frames(tables: Mapping[str, DataFrame], rules) -> list[DataFrame]:
    """One small DataFrame per table (not-null and accepted-value rules) or per uniqueness rule.

    Every not-null and accepted-value rule of a table is one aggregate in a
    single scan of that table; each uniqueness rule is one grouped count and each
    relationship one anti-join.
    """
    frames: list[DataFrame] = []
    per_table: dict[str, list[str]] = {}
    for table, column, check, values in rules:
        q = quote(column)
        if check == "not_null":
            per_table.setdefault(table, []).append(_result_sql(table, column, check, f"count_if({q} IS NULL)"))
        elif check == "accepted_values":
            listed = ", ".join(literal(v) for v in values)
            bad = f"count(DISTINCT CASE WHEN {q} IS NOT NULL AND {q} NOT IN ({listed}) THEN {q} END)"
            per_table.setdefault(table, []).append(_result_sql(table, column, check, bad))
        elif check == "relationships":
            parent, key = values
            lost = orphans(tables[table], column, tables[parent], key)
            frames.append(lost.agg(F.expr(_result_sql(table, column, check, "coalesce(sum(child_rows), 0)")).alias("r")))
        elif check == "unique":
            frames.append(unique(tables[table], column).agg(F.expr(_result_sql(table, column, check, "count(1)")).alias("r")))
        else:
            raise ValueError(f"unknown check {check!r}")
    for table, results in per_table.items():
        frames.append(tables[table].agg(F.expr(f"array({', '.join(results)})").alias("rs")).selectExpr("explode(rs) AS r"))
    return frames


def _ordered(results: DataFrame, rules) -> DataFrame:
    pairs = ", ".join(f"{literal(f'{t}|{c}|{k}')}, {i}" for i, (t, c, k, _) in enumerate(rules))
    order = F.expr(f"map({pairs})[concat_ws('|', table_name, column_name, check_name)]")
    return results.withColumn("_order", order).orderBy("_order").drop("_order")


def run_checks(tables: Mapping[str, DataFrame], rules, fail_fast: bool = False) -> DataFrame:
    """Run a rule suite: one row per rule with ``failures`` and ``passed``.

    ``rules`` are (table, column, check, argument) tuples.  Checks are 'not_null',
    'unique', 'accepted_values' with the list of values, and 'relationships'
    with the parent table and column, which counts the rows whose non-NULL value the parent lacks.  By default every rule runs, in
    shared scans.  With ``fail_fast=True`` the rules run one at a time in the
    given order and the suite stops after the first failing rule; the result
    then holds the rules that ran.
    """
    spark = next(iter(tables.values())).sparkSession
    if not fail_fast:
        results = _union(f.select("r.*") for f in _rule_frames(tables, rules))
        return _ordered(results.withColumn("passed", F.col("failures") == 0), rules)
    ran = []
    for rule in rules:
        (row,) = _rule_frames(tables, [rule])[0].select("r.*").collect()
        ran.append((row.table_name, row.column_name, row.check_name, row.failures))
        if row.failures:
            break
    return spark.createDataFrame(ran, RESULT_SCHEMA).withColumn("passed", F.col("failures") == 0)


def pass_rate(results: DataFrame, total_rules: int | None = None) -> DataFrame:
    """Share of rules that passed, as passed rules / rules (or / ``total_rules``)."""
    total = F.lit(total_rules) if total_rules is not None else F.count(F.lit(1))
    return results.agg(
        count_if(F.col("passed")).alias("passed_rules"),
        total.cast("long").alias("total_rules"),
    ).withColumn("pass_rate", F.col("passed_rules") / F.col("total_rules"))

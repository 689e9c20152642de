"""Column and table profiles of any flat DataFrame, and quality scores built on them.

Per-column statistics of one table come from one wide aggregate (one scan),
reshaped into one row per column with ``inline``.  Whole-row duplicates are one
grouped count over all columns, which Spark combines map-side, so a row copied
a billion times is reduced before the shuffle.  Exact medians and quartiles use
the range-partitioned ranking of :mod:`mercato.operators.quantiles`.

Percentages are rounded to two decimals, halves away from zero; an empty table
gives NULL percentages.  NaN counts as NULL in value statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.numeric import count_if, literal, pct, pct_sql, quote
from mercato.operators.quantiles import exact_percentiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value_sql(field: T.StructField) -> str:
    """SQL text of a column with NaN as NULL for floating types."""
    q = quote(field.name)
    return f"CASE WHEN NOT isnan({q}) THEN {q} END" if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else q


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def table_shape(df: DataFrame, table: str, size_bytes: int | None = None) -> DataFrame:
    """Rows, columns and stored size in MiB (NULL when not known)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(table).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("long").alias("columns"),
        F.lit(None if size_bytes is None else size_bytes / 1048576.0).cast("double").alias("size_mb"),
    )


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, non-NULL and NULL counts and their percentages."""
    structs = ", ".join(
        f"named_struct('column_name', {literal(f.name)}, 'data_type', {literal(f.dataType.simpleString())}, "
        f"'non_null', count({_value_sql(f)}), 'null_count', count(1) - count({_value_sql(f)}))"
        for f in df.schema.fields
    )
    out = df.agg(F.expr(f"array({structs})").alias("_cols"), F.count(F.lit(1)).alias("_rows"))
    return out.selectExpr(
        f"{literal(table)} AS table_name", "_rows", "inline(_cols)"
    ).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "CAST(non_null AS BIGINT) AS non_null",
        "CAST(null_count AS BIGINT) AS null_count",
        f"{pct_sql('null_count', '_rows')} AS null_percentage",
        f"{pct_sql('non_null', '_rows')} AS non_null_percentage",
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column, from one scan: type, NULL counts and percentages, exact distinct values and text lengths.

    Length statistics are NULL for non-text columns.
    """
    parts = []
    for f in df.schema.fields:
        v, q = _value_sql(f), quote(f.name)
        text = isinstance(f.dataType, T.StringType)
        parts.append(
            f"named_struct('column_name', {literal(f.name)}, 'data_type', {literal(f.dataType.simpleString())}, "
            f"'non_null', count({v}), 'null_count', count(1) - count({v}), "
            f"'distinct_values', CAST(count(DISTINCT {v}) AS BIGINT), "
            f"'min_length', {f'CAST(min(length({q})) AS BIGINT)' if text else 'CAST(NULL AS BIGINT)'}, "
            f"'max_length', {f'CAST(max(length({q})) AS BIGINT)' if text else 'CAST(NULL AS BIGINT)'}, "
            f"'empty_strings', {f'CAST(count_if(length({q}) = 0) AS BIGINT)' if text else 'CAST(NULL AS BIGINT)'})"
        )
    out = df.agg(F.expr(f"array({', '.join(parts)})").alias("_cols"), F.count(F.lit(1)).alias("_rows"))
    return out.selectExpr(f"{literal(table)} AS table_name", "_rows", "inline(_cols)").selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "CAST(non_null AS BIGINT) AS non_null",
        "CAST(null_count AS BIGINT) AS null_count",
        f"{pct_sql('null_count', '_rows')} AS null_percentage",
        f"{pct_sql('non_null', '_rows')} AS non_null_percentage",
        "distinct_values",
        "min_length",
        "max_length",
        "empty_strings",
    )


def distinct_profile(df: DataFrame, table: str, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: number of distinct non-NULL values, exact or estimated.

    Exact counting uses Spark's distinct aggregation (values shuffled by
    (column, value), combined map-side).  ``approx=True`` turns the table into
    (column, value) pairs and keeps one HyperLogLog++ sketch per column with
    relative standard deviation ``rsd``; only the sketches are shuffled.
    """
    if not approx:
        structs = ", ".join(
            f"named_struct('column_name', {literal(f.name)}, 'distinct_values', CAST(count(DISTINCT {_value_sql(f)}) AS BIGINT))"
            for f in df.schema.fields
        )
        return df.agg(F.expr(f"array({structs})").alias("_cols")).selectExpr(f"{literal(table)} AS table_name", "inline(_cols)")
    return approx_distinct_profile({table: df}, rsd)


def approx_distinct_profile(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column of several tables in one aggregate.

    Every table becomes (table, column, value-as-text) rows; one HyperLogLog++
    sketch per column with relative standard deviation ``rsd`` is merged across
    partitions, so only sketches are shuffled.  A column without values gets 0.
    """
    frames = []
    names = []
    for table, df in tables.items():
        pairs = ", ".join(
            f"named_struct('column_name', {literal(f.name)}, 'value', {_text_key_sql(f)})" for f in df.schema.fields
        )
        frames.append(df.selectExpr(f"{literal(table)} AS table_name", f"inline(array({pairs}))"))
        names += [(table, f.name, None) for f in df.schema.fields]
    spark = frames[0].sparkSession
    listed = spark.createDataFrame(names, "table_name string, column_name string, value string")
    return (
        _union(frames + [listed])
        .groupBy("table_name", "column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    )


def _text_key_sql(field: T.StructField) -> str:
    """A value as text that is equal exactly when the values are (NaN as NULL, -0.0 as 0.0)."""
    v = _value_sql(field)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        v = f"({v} + 0.0D)"
    return f"CAST({v} AS STRING)"


def long_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value) rows for numeric ``columns``, NaN as NULL, as double."""
    fields = {f.name: f for f in df.schema.fields}
    pairs = ", ".join(
        f"named_struct('column_name', {literal(c)}, 'value', CAST({_value_sql(fields[c])} AS DOUBLE))" for c in columns
    )
    return df.selectExpr(f"{literal(table)} AS table_name", f"inline(array({pairs}))")


def _long_values_of(tables: Mapping[str, DataFrame]) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Numeric values of all ``tables`` stacked as (table_name, column_name, value), and the column list."""
    frames, names = [], []
    for table, df in tables.items():
        cols = numeric_columns(df)
        if cols:
            frames.append(long_values(df, table, cols))
            names += [(table, c) for c in cols]
    return (_union(frames) if frames else None), names


def numeric_profile(tables: Mapping[str, DataFrame] | DataFrame, table: str | None = None) -> DataFrame | None:
    """Per numeric column: mean, exact median, min, max and sample standard deviation.

    Takes one table (``df, name``) or a mapping of tables; all columns of all
    tables share one aggregate and one exact-percentile pass.
    """
    tables = {table: tables} if isinstance(tables, DataFrame) else tables
    values, names = _long_values_of(tables)
    if values is None:
        return None
    keys = ["table_name", "column_name"]
    stats = values.groupBy(*keys).agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("std_dev"),
    )
    med = exact_percentiles(values, keys, "value", [0.5]).select(*keys, F.col("value").alias("median"))
    spark = values.sparkSession
    listed = spark.createDataFrame(names, "table_name string, column_name string")
    return listed.join(stats, keys, "left").join(med, keys, "left").select(
        *keys, "mean", "median", "min_value", "max_value", "std_dev"
    )


def string_profile(df: DataFrame, table: str) -> DataFrame:
    """Per text column: shortest and longest length in code points and empty strings."""
    cols = string_columns(df)
    if not cols:
        return None
    structs = ", ".join(
        f"named_struct('column_name', {literal(c)}, 'min_length', CAST(min(length({quote(c)})) AS BIGINT), "
        f"'max_length', CAST(max(length({quote(c)})) AS BIGINT), "
        f"'empty_strings', CAST(count_if(length({quote(c)}) = 0) AS BIGINT))"
        for c in cols
    )
    return df.agg(F.expr(f"array({structs})").alias("_cols")).selectExpr(f"{literal(table)} AS table_name", "inline(_cols)")


def duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows that copy an earlier row (all columns equal, NULL = NULL, NaN = NaN)."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return copies.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("_distinct"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        pct(F.col("rows") - F.col("_distinct"), "rows").alias("duplicate_pct"),
    )


def outlier_profile(tables: Mapping[str, DataFrame] | DataFrame, table: str | None = None) -> DataFrame | None:
    """Per numeric column: quartiles, 1.5 IQR fences and the number of values outside them.

    The fences (one row per column, a bound known from the schemas) are
    broadcast to the values for counting.
    """
    tables = {table: tables} if isinstance(tables, DataFrame) else tables
    values, names = _long_values_of(tables)
    if values is None:
        return None
    keys = ["table_name", "column_name"]
    quart = exact_percentiles(values, keys, "value", [0.25, 0.75]).groupBy(*keys).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    fences = quart.select(
        *keys,
        "q1",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    ).checkpoint(eager=True)
    v = F.col("value")
    counts = (
        values.where(v.isNotNull())
        .join(F.broadcast(fences), keys)
        .groupBy(*keys)
        .agg(count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    )
    listed = values.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return (
        listed.join(fences, keys, "left")
        .join(counts, keys, "left")
        .select(*keys, "q1", "q3", "lower_fence", "upper_fence", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
    )


def approx_numeric_profile(df: DataFrame, table: str, accuracy: int = 10000) -> DataFrame:
    """Per numeric column: exact value count and approximate quartiles and median.

    ``percentile_approx`` merges bounded sketches, so the rank error is at most
    ``n / accuracy``.
    """
    cols = numeric_columns(df)
    if not cols:
        return None
    values = long_values(df, table, cols)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = values.groupBy("table_name", "column_name").agg(F.count("value").cast("long").alias("value_count"), q.alias("_q"))
    names = df.sparkSession.createDataFrame([(table, c) for c in cols], "table_name string, column_name string")
    return names.join(stats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count"),
        F.col("_q")[0].alias("approx_p25"),
        F.col("_q")[1].alias("approx_median"),
        F.col("_q")[2].alias("approx_p75"),
    )


def over_tables(profile, tables: Mapping[str, DataFrame], **kwargs) -> DataFrame:
    """Apply a per-table profile to several tables and stack the results; None when no table has a result."""
    frames = [f for f in (profile(df, name, **kwargs) for name, df in tables.items()) if f is not None]
    return _union(frames) if frames else None


def quality_scores(nulls: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Per table: ``max(0, 100 - 0.5 * sum(null %) - 2 * duplicate %)`` from rounded percentages.

    Also ``columns`` and ``avg_null_pct`` (unrounded mean of the column
    percentages).  An empty table gives a NULL score.
    """
    per_table = nulls.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("long").alias("columns"),
        F.sum("null_percentage").alias("_null_sum"),
        F.avg("null_percentage").alias("avg_null_pct"),
    )
    raw = F.lit(100.0) - 0.5 * F.col("_null_sum") - 2.0 * F.col("duplicate_pct")
    score = F.when(raw.isNotNull(), F.greatest(F.lit(0.0), raw))
    return per_table.join(duplicates, "table_name").select(
        "table_name",
        "rows",
        "columns",
        "avg_null_pct",
        "duplicate_rows",
        "duplicate_pct",
        score.alias("quality_score"),
    )


def profile_summary(nulls: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Per table: rows, columns, mean null percentage, duplicate rows, quality score and band."""
    return quality_scores(nulls, duplicates).select(
        "table_name",
        "rows",
        "columns",
        "avg_null_pct",
        "duplicate_rows",
        "quality_score",
        quality_band("quality_score").alias("band"),
    )


def quality_band(score: Column | str) -> Column:
    """green from 90, yellow from 70, otherwise red; NULL for a NULL score."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= 90, "green").when(s >= 70, "yellow").when(s.isNotNull(), "red")


def dataset_score(scores: DataFrame) -> DataFrame:
    """Number of tables profiled and the unweighted mean of their scores (NULL scores left out)."""
    return scores.agg(
        F.count(F.lit(1)).cast("long").alias("total_tables"),
        F.avg("quality_score").alias("avg_quality_score"),
    )


def quality_issues(nulls: DataFrame, duplicates: DataFrame, null_limit: float = 10.0, duplicate_limit: float = 5.0) -> DataFrame:
    """Columns with more than ``null_limit`` % NULLs and tables with more than ``duplicate_limit`` % copies."""
    col_issues = nulls.where(F.col("null_percentage") > null_limit).select(
        "table_name", "column_name", F.lit("nulls").alias("issue"), F.col("null_percentage").alias("percentage")
    )
    table_issues = duplicates.where(F.col("duplicate_pct") > duplicate_limit).select(
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.lit("duplicates").alias("issue"),
        F.col("duplicate_pct").alias("percentage"),
    )
    return col_issues.unionByName(table_issues)


__all__ = [
    "approx_numeric_profile",
    "dataset_score",
    "distinct_profile",
    "duplicate_profile",
    "long_values",
    "null_profile",
    "numeric_profile",
    "outlier_profile",
    "over_tables",
    "profile_summary",
    "quality_band",
    "quality_issues",
    "quality_scores",
    "string_profile",
    "table_shape",
]

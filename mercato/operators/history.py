"""Keeping figures and classes over successive loads, without reading earlier loads again.

Profiles of single loads are stored with mergeable sketches: a HyperLogLog sketch
of the distinct values and a KLL sketch of the order of numbers.  Histories of classes
are tables of periods, each with the dates between which it was valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import literal, quote

DISTINCT_BITS = 12  # of the HyperLogLog sketches; 2 standard deviations are about 3%
RANK_SIZE = 1024  # of the KLL sketches; ranks are off by about 0.3% of the rows
FIGURES = ("table_name string, load string, column_name string, row_count bigint, missing bigint, "
           "distinct_values binary, ranks binary")


def _figures_sql(name: str, kind: str) -> str:
    """SQL text of the figures of one column, as a struct."""
    value = f"nanvl({quote(name)}, NULL)" if kind in ("double", "float") else quote(name)
    # The sketch passes over empty text, so values enter it by their hashes.
    hashed = f"IF({value} IS NULL, NULL, xxhash64({value}))"
    ranks = f"kll_sketch_agg_double(CAST({value} AS DOUBLE), {RANK_SIZE})" if kind in ("double", "float", "int", "bigint") else "CAST(NULL AS BINARY)"
    return (f"named_struct('column_name', {literal(name)}, 'row_count', count(1), 'missing', count_if({value} IS NULL), "
            f"'distinct_values', hll_sketch_agg({hashed}, {DISTINCT_BITS}), 'ranks', {ranks})")


def store_load_figures(rows: DataFrame, root: str, table: str, load: Column) -> None:
    """Profile the ``rows`` of one or more loads of a table and store their figures under ``root``.

    ``load`` names the load of each row.  Figures that are already stored for one of these loads are
    replaced; those of other loads are neither read nor changed.
    """
    columns = ", ".join(_figures_sql(name, kind) for name, kind in rows.dtypes)
    figures = rows.withColumn("_load", load).groupBy(F.lit(table).alias("table_name"), F.col("_load").alias("load")).agg(
        F.expr(f"array({columns})").alias("figures"))
    figures.select("table_name", "load", F.inline("figures")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("table_name", "load").parquet(root)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Per table, column and load: the profile of that load and all earlier ones, in text order of their names."""
    figures = spark.read.schema(FIGURES).parquet(root)
    so_far = Window.partitionBy("table_name", "column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = figures.select(
        "table_name", "column_name", "load", F.sum("row_count").over(so_far).alias("row_count"), F.sum("missing").over(so_far).alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values").over(so_far)).alias("approx_distinct"),
        F.count("ranks").over(so_far).alias("ranked"), F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"))
    known = (F.col("ranked") > 0) & (F.col("row_count") > F.col("missing"))
    quartiles = {"approx_p25": 0.25, "approx_median": 0.5, "approx_p75": 0.75}
    return total.select("*", *[
        F.when(known, F.kll_sketch_get_quantile_double("ranks", F.lit(p))).alias(name) for name, p in quartiles.items()]).drop("ranked", "ranks")


def periods(snapshots: DataFrame, key: str, classes: list[str]) -> DataFrame:
    """The history in a table of dated snapshots (``key``, ``classes`` and load_date).

    One row per key and unbroken run of loads with the same classes: valid_from is the run's
    first load, valid_to the first load after it, NULL for the period that is current.  A key that a load
    lacks has no period for it.
    """
    loads = snapshots.select("load_date").distinct()
    dates = loads.select("load_date", F.lead("load_date").over(Window.orderBy("load_date")).alias("next_load"))
    by_date = Window.partitionBy(key).orderBy("load_date")
    rows = snapshots.select(key, *classes, "load_date").join(F.broadcast(dates), "load_date")
    goes_on = F.lag("next_load").over(by_date) == F.col("load_date")
    for name in classes:
        goes_on = goes_on & F.lag(name).over(by_date).eqNullSafe(F.col(name))
    rows = rows.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = rows.withColumn("run", F.sum("starts").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The last load has no next one, and so its periods have no end.
    last = F.max_by("next_load", "load_date")
    found = runs.groupBy(key, "run", *classes).agg(F.min("load_date").alias("valid_from"), last.alias("valid_to"))
    return found.select(key, *classes, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def add_load(history: DataFrame, snapshot: DataFrame, key: str, classes: list[str], load_date: dt.date) -> DataFrame:
    """The history after one more load.

    Periods that had ended stay as they are.  The newest load may be added again, also with
    corrected rows: what it had changed is undone first.  An earlier date is a ValueError.
    """
    newest = history.agg(F.max(F.greatest("valid_from", F.coalesce("valid_to", "valid_from")))).first()[0]
    if newest and load_date < newest:
        raise ValueError(f"the history already goes to {newest}, after {load_date}")
    day = F.lit(load_date)
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    ended, still_open = before.where("valid_to is not null"), before.where("valid_to is null").drop("valid_to", "is_current")
    seen = snapshot.select(key, F.struct(*classes).alias("now"))
    both = still_open.select(key, F.struct(*classes).alias("old"), "valid_from").join(seen, key, "full")
    same = F.col("old").eqNullSafe(F.col("now"))
    kept = F.when(F.col("old").isNotNull(), F.struct(
        F.col("old").alias("of"), F.col("valid_from"), F.when(~same, day).alias("valid_to")))
    new = F.when(F.col("now").isNotNull() & ~same, F.struct(
        F.col("now").alias("of"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    rows = both.select(key, F.explode(F.array_compact(F.array(kept, new))).alias("period")).select(
        key, "period.of.*", "period.valid_from", "period.valid_to")
    rows = ended.drop("is_current").unionByName(rows)
    return rows.select(key, *classes, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))

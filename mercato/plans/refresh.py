"""Bringing the stored order fact up to date without building all of it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.changes import compare, hash_sum, row_hash
from mercato.plans import versions
from mercato.plans.context import Models, job_dir, write_table
from mercato.plans.models import fct_orders_frame
from mercato.plans.reference_sql import AUDIT_COLUMNS

# The sources with rows of an order; its customer comes by way of the order's header.
PER_ORDER = ("order_headers", "order_items", "order_payments", "order_reviews")


def order_inputs(models: Models) -> DataFrame:
    """Per order: a digest of all source rows that its fact rows are made from."""
    customers = models.raw("customers")
    customers = customers.select("customer_id", row_hash(customers.columns).alias("customer"))
    parts = None
    for name in PER_ORDER:
        rows = models.raw(name)
        columns = rows.columns
        if name == "order_headers":
            rows, columns = rows.join(customers, "customer_id", "left"), [*columns, "customer"]
        part = rows.select("order_id", F.xxhash64(F.lit(name), row_hash(columns)).alias("hashed"))
        parts = part if parts is None else parts.union(part)
    return parts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), hash_sum(F.col("hashed")).alias("digest"))


def _only(models: Models, orders: DataFrame) -> Models:
    """The sources cut down to some orders and their customers."""
    tables = {name: models.raw(name).join(orders, "order_id", "left_semi") for name in PER_ORDER}
    customers = tables["order_headers"].select("customer_id")
    tables["customers"] = models.raw("customers").join(customers, "customer_id", "left_semi")
    return Models(models.spark, models.source_dir, models.literal_case, models.at, tables)


def refresh_order_fact(models: Models, root: str) -> DataFrame:
    """Make the order fact stored under ``root`` equal to a full build from the sources of ``models``.

    A digest of each order's source rows is kept beside the fact.  Only orders whose
    digest changed are built again, and only those whose fact rows then differ are
    replaced; the others keep their rows and audit times.  The first call stores the
    whole fact.

    Returns one row per order found before or after: order_id, change ('added', 'removed',
    'changed' or 'unchanged'), previous_rows and current_rows.
    """
    spark, work = models.spark, job_dir(models.spark, "refresh")
    inputs = write_table(order_inputs(models), f"{work}/inputs")
    before = versions.current(spark, root, "fct_orders")
    if before is None:
        versions.replace(spark, root, {"fct_orders": fct_orders_frame(models), "inputs": inputs})
        after = versions.current(spark, root, "fct_orders")
        return compare(after.limit(0), after, "order_id", AUDIT_COLUMNS)

    known = versions.current(spark, root, "inputs").select("order_id", F.struct("rows", "digest").alias("known"))
    differs = ~F.col("known").eqNullSafe(F.struct("rows", "digest"))
    touched = write_table(inputs.join(known, "order_id", "full").where(differs).select("order_id"), f"{work}/touched")
    if touched.isEmpty():
        return compare(before, before, "order_id", AUDIT_COLUMNS)

    built = write_table(fct_orders_frame(_only(models, touched)), f"{work}/built")
    stale = before.join(touched, "order_id", "left_semi")
    changed = write_table(
        compare(stale, built, "order_id", AUDIT_COLUMNS).where("change <> 'unchanged'").select("order_id"), f"{work}/changed")
    after = before.join(changed, "order_id", "left_anti").unionByName(built.join(changed, "order_id", "left_semi"))
    versions.replace(spark, root, {"fct_orders": after, "inputs": inputs})
    return compare(before, versions.current(spark, root, "fct_orders"), "order_id", AUDIT_COLUMNS)

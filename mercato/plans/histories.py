"""Jobs that keep what successive loads looked like."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.history import add_load, load_history, periods, store_load_figures
from mercato.plans import versions
from mercato.plans.context import run_concurrently, source_job_dir
from mercato.sources.tables import read_table

SELLER_CLASSES = ["seller_tier", "delivery_performance"]
# The time whose month tells with which load a row arrives.
ARRIVES = {"order_headers": "order_purchase_timestamp", "order_items": "shipping_limit_date", "order_reviews": "review_creation_date"}


def profile_load_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the order extracts month by month, each month together with all earlier ones."""
    root = source_job_dir(spark, "load_figures", source_dir)
    month = {table: F.coalesce(F.substring(time, 1, 7), F.lit("0000-00")) for table, time in ARRIVES.items()}
    run_concurrently([lambda t=t: store_load_figures(read_table(spark, source_dir, t), root, t, month[t]) for t in ARRIVES])
    return load_history(spark, root).withColumnRenamed("load", "load_month")


def start_seller_history(spark: SparkSession, snapshots: DataFrame, root: str) -> None:
    """Store the history of the seller classes in dated snapshots of the seller dimension."""
    versions.replace(spark, root, {"seller_history": periods(snapshots, "seller_id", SELLER_CLASSES)})


def add_to_seller_history(spark: SparkSession, sellers: DataFrame, root: str, load_date: dt.date) -> DataFrame:
    """Add the seller dimension of one load to the stored history and return it."""
    history = versions.current(spark, root, "seller_history")
    if history is None:
        start_seller_history(spark, sellers.withColumn("load_date", F.lit(load_date)), root)
    else:
        versions.replace(spark, root, {"seller_history": add_load(history, sellers, "seller_id", SELLER_CLASSES, load_date)})
    return versions.current(spark, root, "seller_history")

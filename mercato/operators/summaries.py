"""Per-key summaries that the enriched tables and marts are built from.

Every summary is one ``groupBy(key).agg(...)``, which Spark runs as a partial
aggregate before the shuffle and a final one after it, so a hot key (one seller
holding a tenth of all lines) is collapsed map-side and never lands whole in
one task.  Money is summed exactly in cents.

The per-order review statistics replace many-to-many joins: instead of joining
every order line to every review of its order and aggregating the product, the
marts join one summary row per order and weight it, which gives the same sums
and counts with one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.numeric import cents, count_if, money_sum


def money_mean(x: Column | str) -> Column:
    """Mean of a money column from its exact cent total: ``sum / count``."""
    x = F.col(x) if isinstance(x, str) else x
    return F.try_divide(F.sum(cents(x)).cast("double") / F.lit(100.0), F.count(x).cast("double"))


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: total paid, number of payment types, largest instalment count above 1."""
    n = F.col("payment_installments")
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_payment"),
        F.size(F.collect_set("payment_type")).cast("long").alias("payment_method_count"),
        F.max(F.when(n > 1, n)).alias("max_installments"),
    )


def basket_summary(items: DataFrame) -> DataFrame:
    """Per order: line count, price, freight and line-cost totals, mean price."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("item_count"),
        money_sum("price").alias("total_items_price"),
        money_sum("freight_value").alias("total_freight"),
        money_sum("total_item_cost").alias("total_order_value"),
        money_mean("price").alias("avg_item_price"),
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, unrounded mean score, highest and lowest score."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("review_count"),
        F.avg("review_score").alias("avg_rating"),
        F.max("review_score").alias("max_rating"),
        F.min("review_score").alias("min_rating"),
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per order: additive review statistics for weighting joins.

    ``review_rows`` (rows), ``review_ids`` (non-NULL ids), ``score_sum``,
    ``score_n`` (non-NULL scores), ``positive`` (score >= 4), ``negative``
    (score <= 2).
    """
    s = F.col("review_score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("review_rows"),
        F.count("review_id").cast("long").alias("review_ids"),
        F.sum(s).cast("long").alias("score_sum"),
        F.count(s).cast("long").alias("score_n"),
        count_if(s >= 4).alias("positive"),
        count_if(s <= 2).alias("negative"),
    )


def line_cost_stats(items: DataFrame) -> DataFrame:
    """Per order: exact line-cost total in cents and the number of costed lines."""
    return items.groupBy("order_id").agg(
        F.sum(cents("total_item_cost")).alias("cost_cents"),
        F.count("total_item_cost").cast("long").alias("cost_n"),
    )

"""Marts: the order fact and the customer, product and seller dimensions.

Inputs are staged or enriched tables.  Each mart aggregates its measures per key
and left-joins them to its base table, so a key without activity keeps NULL
measures (never filled after the final join).  Measures defined over a
many-to-many join (lines x reviews of the same order) are computed from one
additive summary row per order, weighted by the number of rows the expansion
would produce: same sums, counts and means, without materialising the product
of the two sides.  Each per-order summary is left-joined on its own, so a
query that uses none of its columns never reads its table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.classify import (
    customer_segment,
    delivery_performance,
    order_rating_category,
    product_rating_category,
    sales_category,
    seller_tier,
)
from mercato.functions.numeric import cents, cents_to_money, count_if, money_sum, pct, round2, safe_ratio
from mercato.operators.staging import audit_time
from mercato.operators.summaries import basket_summary, line_cost_stats, review_stats, review_summary


def fct_orders(
    orders_enhanced: DataFrame, items: DataFrame, reviews: DataFrame, at=None
) -> DataFrame:
    """Order fact: one row per enhanced order with basket and review measures.

    ``orders_enhanced`` is ``int_orders_enhanced``; ``items`` holds the order
    lines (``int_order_items_enriched`` or ``stg_order_items``); ``reviews`` is
    ``stg_reviews``.
    """
    joined = orders_enhanced.join(basket_summary(items), "order_id", "left").join(
        review_summary(reviews), "order_id", "left"
    )
    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        F.col("region").alias("customer_region"),
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "days_to_delivery",
        "days_late",
        "delivered_on_time",
        F.col("total_payment").alias("payment_amount"),
        "payment_method_count",
        "max_installments",
        "item_count",
        "total_items_price",
        "total_freight",
        "total_order_value",
        "avg_item_price",
        "review_count",
        "avg_rating",
        "max_rating",
        "min_rating",
        order_rating_category("avg_rating").alias("rating_category"),
        "loaded_at",
        audit_time(at).alias("updated_at"),
    )


def customer_measures(orders: DataFrame, items: DataFrame, reviews: DataFrame, literal_case: bool = False) -> DataFrame:
    """Per customer_id: order activity, lifetime value and satisfaction.

    Activity counts order rows; lifetime value and the mean line cost come from
    the orders' lines; ratings from the orders' reviews.  With
    ``literal_case=True`` the completed and canceled counts compare the
    upper-cased status with lower-case words, so they stay 0 (literal letter-case mode).
    """
    status = F.col("order_status")
    if literal_case:
        completed, canceled = status == "delivered", status.isin("canceled", "unavailable")
    else:
        completed, canceled = status == "DELIVERED", status.isin("CANCELED", "UNAVAILABLE")
    base = orders.select("order_id", "customer_id", "order_status", "delivered_on_time", "order_purchase_timestamp")
    rows = base.join(line_cost_stats(items), "order_id", "left").join(review_stats(reviews), "order_id", "left")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        count_if(F.col("delivered_on_time")).alias("on_time_orders"),
        F.sum("cost_cents").alias("_cost_cents"),
        F.sum("cost_n").alias("_cost_n"),
        count_if(completed).alias("completed_orders"),
        count_if(canceled).alias("canceled_orders"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("score_n").alias("_score_n"),
        F.coalesce(F.sum("review_ids"), F.lit(0)).cast("long").alias("total_reviews"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive_reviews"),
    ).select(
        "customer_id",
        "total_orders",
        "on_time_orders",
        pct("on_time_orders", "total_orders").alias("on_time_pct"),
        "completed_orders",
        "canceled_orders",
        cents_to_money("_cost_cents").alias("total_lifetime_value"),
        safe_ratio(cents_to_money("_cost_cents"), "_cost_n").alias("avg_order_value"),
        "last_order_date",
        "first_order_date",
        round2(safe_ratio("_score_sum", "_score_n")).alias("avg_customer_rating"),
        "total_reviews",
        "positive_reviews",
    )


def dim_customers(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    literal_case: bool = False,
    at=None,
) -> DataFrame:
    """Customer dimension: one row per staged customer account.

    ``customers`` is ``stg_customers``; ``orders`` any table with one row per
    enhanced order (``int_orders_enhanced`` or ``stg_orders``); ``items`` the
    order lines; ``reviews`` ``stg_reviews``.
    """
    base = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state", "region", "loaded_at")
    measures = customer_measures(orders, items, reviews, literal_case)
    return base.join(measures, "customer_id", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "region",
        "total_orders",
        "on_time_orders",
        "on_time_pct",
        "completed_orders",
        "canceled_orders",
        "total_lifetime_value",
        "avg_order_value",
        "last_order_date",
        "first_order_date",
        "avg_customer_rating",
        "total_reviews",
        "positive_reviews",
        customer_segment("total_lifetime_value").alias("customer_segment"),
        "loaded_at",
        audit_time(at).alias("updated_at"),
    )


def product_measures(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product_id: sales over its lines and ratings over its lines' order reviews.

    Lines meet the review summary of their order and are reduced to one row per (product, order) in
    the same place, so they are shuffled once and a product's distinct orders are a plain count.
    """
    lines = items.select("product_id", "order_id", "price", cents("price").alias("_price_c"), cents("total_item_cost").alias("_cost_c"))
    per_order = lines.join(review_stats(reviews), "order_id", "left").groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("_price_c").alias("_price_c"),
        F.count("price").alias("_price_n"),
        F.min("price").alias("_min"),
        F.max("price").alias("_max"),
        F.sum("_cost_c").alias("_cost_c"),
        *[F.sum(name).alias(name) for name in ("review_ids", "score_sum", "score_n", "positive", "negative")],
    )
    return per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum("_lines").cast("long").alias("total_items_sold"),
        cents_to_money(F.sum("_price_c")).alias("total_revenue"),
        round2(safe_ratio(cents_to_money(F.sum("_price_c")), F.sum("_price_n"))).alias("avg_price"),
        F.min("_min").alias("min_price"),
        F.max("_max").alias("max_price"),
        cents_to_money(F.sum("_cost_c")).alias("total_cost_value"),
        F.coalesce(F.sum("review_ids"), F.lit(0)).cast("long").alias("total_reviews"),
        round2(safe_ratio(F.sum("score_sum"), F.sum("score_n"))).alias("avg_rating"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive_reviews"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("long").alias("negative_reviews"),
    )


def dim_products(products: DataFrame, items: DataFrame, reviews: DataFrame, at=None) -> DataFrame:
    """Product dimension: one row per staged product with sales, ratings and classes."""
    base = products.select(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        F.col("product_photos_qty").alias("photo_count"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_volume_liters",
        "incomplete_info",
        "loaded_at",
    )
    measures = product_measures(items, reviews)
    out = base.join(measures, "product_id", "left")
    cols = [c for c in out.columns if c != "loaded_at"]
    return out.select(
        *cols,
        sales_category("total_items_sold").alias("sales_category"),
        product_rating_category("avg_rating").alias("rating_category"),
        "loaded_at",
        audit_time(at).alias("updated_at"),
    )


def seller_range(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller_id: distinct products and categories sold, and mean photos per line.

    Lines are first reduced to one row per (seller, product), so products are a
    plain count; the categories of a seller are a handful of names.
    """
    sold = items.groupBy("seller_id", "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    prod = products.select("product_id", "product_category_name", "product_photos_qty")
    photos, lines = F.col("product_photos_qty"), F.col("_lines")
    return sold.join(prod, "product_id", "left").groupBy("seller_id").agg(
        F.count("product_id").cast("long").alias("product_count"),
        F.size(F.collect_set("product_category_name")).cast("long").alias("category_count"),
        round2(safe_ratio(F.sum(photos * lines), F.sum(F.when(photos.isNotNull(), lines)))).alias("avg_photos_per_product"),
    )


def seller_activity(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller_id: orders, items and money, and delivery and rating over order x line x review rows.

    Each line meets one row with what is known of its order, and stands for
    ``order rows * max(1, reviews of the order)`` rows of the order x line x review left
    join.  Lines of unknown orders count as sales only.  Everything up to the
    rows per (seller, order) happens where the order is, after one shuffle of the lines.
    """
    known = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_if(F.col("delivered_on_time")).alias("_on_time"),
        F.sum("days_late").alias("_late"),
        F.count("days_late").alias("_late_rows"),
    )
    lines = items.select("order_id", "seller_id", "price", cents("price").alias("_price_c"), cents("total_item_cost").alias("_cost_c"))
    rows = lines.join(known, "order_id", "left").join(review_stats(reviews), "order_id", "left")
    reviewed = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    sums = {
        "_lines": F.lit(1),
        "_price_c": F.col("_price_c"),
        "_price_n": F.col("price").isNotNull().cast("long"),
        "_cost_c": F.col("_cost_c"),
        "total_items_reviewed": F.col("_rows") * reviewed,
        "on_time_items": F.col("_on_time") * reviewed,
        "_late_sum": F.col("_late") * reviewed,
        "_late_n": F.col("_late_rows") * reviewed,
        "_score_sum": F.col("score_sum") * F.col("_rows"),
        "_score_n": F.col("score_n") * F.col("_rows"),
        "positive_reviews": F.coalesce(F.col("positive"), F.lit(0)) * F.col("_rows"),
    }
    per_order = rows.groupBy("seller_id", "order_id").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    total = per_order.groupBy("seller_id").agg(
        F.count("order_id").cast("long").alias("total_orders"), *[F.sum(name).cast("long").alias(name) for name in sums]
    )
    return total.select(
        "seller_id",
        "total_orders",
        F.col("_lines").alias("total_items_sold"),
        cents_to_money("_price_c").alias("total_revenue"),
        round2(safe_ratio(cents_to_money("_price_c"), "_price_n")).alias("avg_item_price"),
        cents_to_money("_cost_c").alias("total_gross_cost"),
        "total_items_reviewed",
        "on_time_items",
        pct("on_time_items", "total_items_reviewed").alias("on_time_pct"),
        round2(safe_ratio("_late_sum", "_late_n")).alias("avg_days_late"),
        round2(safe_ratio("_score_sum", "_score_n")).alias("avg_seller_rating"),
        "positive_reviews",
    )


def dim_sellers(
    sellers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    at=None,
) -> DataFrame:
    """Seller dimension: one row per staged seller with range, sales, service, tier and class."""
    base = sellers.select("seller_id", "seller_city", "seller_state", "region", "loaded_at")
    out = base.join(seller_range(items, products), "seller_id", "left").join(
        seller_activity(orders, items, reviews), "seller_id", "left"
    )
    return out.select(
        "seller_id",
        "seller_city",
        "seller_state",
        "region",
        "product_count",
        "category_count",
        "avg_photos_per_product",
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "avg_item_price",
        "total_gross_cost",
        "total_items_reviewed",
        "on_time_items",
        "on_time_pct",
        "avg_days_late",
        "avg_seller_rating",
        "positive_reviews",
        seller_tier("total_revenue").alias("seller_tier"),
        delivery_performance("on_time_pct").alias("delivery_performance"),
        "loaded_at",
        audit_time(at).alias("updated_at"),
    )


def seller_classes_by_load(
    sellers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame, load_dates: Sequence[dt.date]
) -> DataFrame:
    """The tier and delivery class that :func:`dim_sellers` gives every seller in each of several growing loads.

    The load of a date holds the orders bought before it or at an unknown time, the
    lines of these orders, and the other tables as given.  An order is counted once, in the
    first load that holds it, and later loads add up what came before, so the tables are
    shuffled once for any number of loads.
    """
    ordered = [F.lit(day) for day in sorted(load_dates)]
    days, bought = F.array(*ordered), F.col("order_purchase_timestamp")
    first_load = F.when(bought.isNull(), ordered[0])
    for day in ordered:
        first_load = first_load.when(bought < day.cast("timestamp_ntz"), day)
    loaded = orders.where(bought.isNull() | (bought < ordered[-1].cast("timestamp_ntz")))
    o = loaded.select("order_id", "delivered_on_time", first_load.alias("load_date"))
    # Where an order has several rows, its lines arrive with the first.
    o = o.withColumn("_arrives", F.row_number().over(Window.partitionBy("order_id").orderBy("load_date")) == 1)
    lines = items.select("order_id", "seller_id", cents("price").alias("_price_c"))
    rows = o.join(review_stats(reviews), "order_id", "left").join(lines, "order_id", "inner")
    weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    added = rows.groupBy("seller_id", "load_date").agg(
        F.sum(F.when(F.col("_arrives"), F.col("_price_c"))).alias("_price_c"),
        F.sum(weight).alias("_items"),
        F.sum(F.when(F.col("delivered_on_time"), weight).otherwise(F.lit(0))).alias("_on_time"),
    )
    in_order = Window.partitionBy("seller_id").orderBy("load_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since, until = F.col("load_date"), F.lead("load_date").over(in_order)
    totals = added.select(
        "seller_id",
        since.alias("_since"),
        until.alias("_until"),
        cents_to_money(F.sum("_price_c").over(so_far)).alias("total_revenue"),
        pct(F.sum("_on_time").over(so_far), F.sum("_items").over(so_far)).alias("on_time_pct"),
    )
    valid = F.filter(days, lambda day: (day >= F.col("_since")) & F.coalesce(day < F.col("_until"), F.lit(True)))
    classes = totals.select("seller_id", F.explode(valid).alias("load_date"), "total_revenue", "on_time_pct")
    return sellers.select("seller_id", F.explode(days).alias("load_date")).join(classes, ["seller_id", "load_date"], "left").select(
        "seller_id",
        seller_tier("total_revenue").alias("seller_tier"),
        delivery_performance("on_time_pct").alias("delivery_performance"),
        "load_date",
    )


def order_value_on_time(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per staged order row: what it is worth (line count and exact total) and whether it was on time."""
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("item_count"),
        money_sum("total_item_cost").alias("total_order_value"),
    )
    return orders.select("order_id", "order_status", "days_late", "delivered_on_time").join(
        basket, "order_id", "left"
    )


__all__ = [
    "customer_measures",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "fct_orders",
    "order_value_on_time",
    "product_measures",
    "seller_activity",
    "seller_classes_by_load",
    "seller_range",
]

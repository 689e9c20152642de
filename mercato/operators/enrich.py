"""Enriched tables: orders with customer and payment context, lines with product and seller context.

Both are left equi-joins on a single key against tables that are unique on it,
so they keep one row per staged row.  No join strategy is forced: adaptive
query execution turns a join into a broadcast when the measured size of a side
is below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps
the sort-merge join, splitting skewed partitions (one seller may hold a large
share of all lines) with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.measures import days_to_delivery
from mercato.operators.summaries import payment_summary

ENHANCED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "region",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "days_late",
    "delivered_on_time",
    "total_payment",
    "payment_method_count",
    "max_installments",
    "days_to_delivery",
    "loaded_at",
)


def int_orders_enhanced(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per staged order with customer attributes, payment totals and days to delivery.

    ``orders``, ``customers`` and ``payments`` are the staged tables.  Unknown
    customers give NULL attributes; orders without kept payments give NULL
    payment totals.
    """
    cust = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state", "region")
    # Payments first: orders are shuffled for both joins, and the customers' text need not come along for the other.
    joined = orders.join(payment_summary(payments), "order_id", "left").join(cust, "customer_id", "left")
    return joined.withColumn(
        "days_to_delivery", days_to_delivery("order_delivered_customer_date", "order_purchase_timestamp")
    ).select(*ENHANCED_ORDER_COLUMNS)


ENRICHED_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "product_category_name",
    "seller_id",
    "seller_city",
    "seller_state",
    "seller_region",
    "price",
    "freight_value",
    "total_item_cost",
    "product_weight_g",
    "product_volume_liters",
    "has_invalid_values",
    "shipping_limit_date",
    "loaded_at",
)


def int_order_items_enriched(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per staged order line with its product's and seller's attributes."""
    prod = products.select("product_id", "product_category_name", "product_weight_g", "product_volume_liters")
    sell = sellers.select("seller_id", "seller_city", "seller_state", F.col("region").alias("seller_region"))
    return (
        items.join(prod, "product_id", "left")
        .join(sell, "seller_id", "left")
        .select(*ENRICHED_ITEM_COLUMNS)
    )

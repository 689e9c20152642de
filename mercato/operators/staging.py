"""Staging models: one cleaned table per raw source.

Each model keeps the source rows one for one (repeats included) after dropping
rows that lack their key, parses timestamp text, turns NaN into NULL and adds a
few derived columns.  Every model is a single ``where`` + ``select``, so Spark
runs it as one narrow, code-generated stage with no shuffle.

``literal_case=True`` compares letter case literally, for parity checks:
region looked up from the raw state, on-time test on the raw status against
'DELIVERED'.  The default compares case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.classify import payment_term_category, region, sentiment
from mercato.functions.measures import (
    days_late,
    days_to_respond,
    delivered_on_time,
    has_invalid_values,
    incomplete_info,
    product_volume_liters,
    seller_responded,
    total_item_cost,
)
from mercato.functions.numeric import nan_to_null
from mercato.functions.timeparse import parse_timestamp


def require(df: DataFrame, *keys: str) -> DataFrame:
    """Rows whose ``keys`` are all non-NULL."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def audit_time(at=None) -> Column:
    """Build time of the rows: ``at`` when given (repeatable runs), else now."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def stg_customers(customers: DataFrame, literal_case: bool = False, at=None) -> DataFrame:
    """Customers with upper-cased city and state and a macro-region."""
    state = F.col("customer_state")
    return require(customers, "customer_id").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        F.upper("customer_city").alias("customer_city"),
        F.upper(state).alias("customer_state"),
        audit_time(at).alias("loaded_at"),
        region(state if literal_case else F.upper(state)).alias("region"),
    )


def stg_sellers(sellers: DataFrame, literal_case: bool = False, at=None) -> DataFrame:
    """Sellers with upper-cased city and state and a macro-region."""
    state = F.col("seller_state")
    return require(sellers, "seller_id").select(
        "seller_id",
        "seller_zip_code_prefix",
        F.upper("seller_city").alias("seller_city"),
        F.upper(state).alias("seller_state"),
        audit_time(at).alias("loaded_at"),
        region(state if literal_case else F.upper(state)).alias("region"),
    )


ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def stg_orders(orders: DataFrame, literal_case: bool = False, at=None) -> DataFrame:
    """Orders with parsed times, upper-cased status, days late and an on-time flag.

    An order is on time when its status is DELIVERED and the delivery timestamp
    is at or before the estimated timestamp.  ``days_late`` compares calendar
    dates, so an order delivered on the estimate's day after midnight is 0 days
    late yet not on time.
    """
    raw_status = F.col("order_status")
    delivered = parse_timestamp("order_delivered_customer_date")
    estimated = parse_timestamp("order_estimated_delivery_date")
    on_time = delivered_on_time(raw_status if literal_case else F.upper(raw_status), delivered, estimated)
    return require(orders, "order_id").select(
        "order_id",
        "customer_id",
        F.upper(raw_status).alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMES],
        audit_time(at).alias("loaded_at"),
        days_late(delivered, estimated).alias("days_late"),
        on_time.alias("delivered_on_time"),
    )


def stg_order_items(items: DataFrame, at=None) -> DataFrame:
    """Order lines with the line cost and a flag for negative money values.

    NULL freight counts as 0 in the line cost; a NULL price gives a NULL cost.
    Negative values are flagged, not removed.
    """
    price = nan_to_null("price")
    freight = nan_to_null("freight_value")
    return require(items, "order_id", "product_id", "seller_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        price.alias("price"),
        freight.alias("freight_value"),
        audit_time(at).alias("loaded_at"),
        total_item_cost(price, freight).alias("total_item_cost"),
        has_invalid_values(price, freight).alias("has_invalid_values"),
    )


def stg_payments(payments: DataFrame, at=None) -> DataFrame:
    """Positive payments with a lower-cased type and a term class."""
    value = nan_to_null("payment_value")
    return payments.where(F.col("order_id").isNotNull() & (value > 0)).select(
        "order_id",
        "payment_sequential",
        F.lower("payment_type").alias("payment_type"),
        "payment_installments",
        value.alias("payment_value"),
        audit_time(at).alias("loaded_at"),
        payment_term_category("payment_installments").alias("payment_term_category"),
    )


def stg_products(products: DataFrame, at=None) -> DataFrame:
    """Products with their volume in litres and a flag for incomplete data."""
    volume = product_volume_liters("product_length_cm", "product_height_cm", "product_width_cm")
    incomplete = incomplete_info("product_category_name", "product_weight_g", "product_length_cm")
    return require(products, "product_id").select(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        audit_time(at).alias("loaded_at"),
        volume.alias("product_volume_liters"),
        incomplete.alias("incomplete_info"),
    )


def stg_reviews(reviews: DataFrame, at=None) -> DataFrame:
    """Reviews with a sentiment label, whether the seller answered and how fast."""
    created = parse_timestamp("review_creation_date")
    answered = parse_timestamp("review_answer_timestamp")
    return require(reviews, "order_id", "review_score").select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        created.alias("review_creation_date"),
        answered.alias("review_answer_timestamp"),
        audit_time(at).alias("loaded_at"),
        sentiment("review_score").alias("sentiment"),
        seller_responded(answered).alias("seller_responded"),
        days_to_respond(answered, created).alias("days_to_respond"),
    )


def stg_customers_as_written(customers: DataFrame, at=None) -> DataFrame:
    """Customers staged with the region looked up from the raw state."""
    return stg_customers(customers, literal_case=True, at=at)


def stg_sellers_as_written(sellers: DataFrame, at=None) -> DataFrame:
    """Sellers staged with the region looked up from the raw state."""
    return stg_sellers(sellers, literal_case=True, at=at)


def stg_orders_as_written(orders: DataFrame, at=None) -> DataFrame:
    """Orders staged with the on-time test on the raw, not upper-cased, status."""
    return stg_orders(orders, literal_case=True, at=at)


def reject_reasons() -> dict[str, tuple[str, list[tuple[str, Column]]]]:
    """Why each staging model drops a source row: model -> (source table, [(reason, condition)]).

    Reasons are tested in order and a row is counted under the first that
    applies; rows matching none are kept by the model.
    """
    c = F.col
    value = nan_to_null("payment_value")
    return {
        "stg_orders": ("order_headers", [("order_id null", c("order_id").isNull())]),
        "stg_customers": ("customers", [("customer_id null", c("customer_id").isNull())]),
        "stg_sellers": ("sellers", [("seller_id null", c("seller_id").isNull())]),
        "stg_products": ("products", [("product_id null", c("product_id").isNull())]),
        "stg_order_items": (
            "order_items",
            [
                ("order_id null", c("order_id").isNull()),
                ("product_id null", c("product_id").isNull()),
                ("seller_id null", c("seller_id").isNull()),
            ],
        ),
        "stg_payments": (
            "order_payments",
            [
                ("order_id null", c("order_id").isNull()),
                ("payment_value not positive", F.coalesce(~(value > 0), F.lit(True))),
            ],
        ),
        "stg_reviews": (
            "order_reviews",
            [("order_id null", c("order_id").isNull()), ("review_score null", c("review_score").isNull())],
        ),
    }


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """The first reason whose condition holds, NULL when the row is kept."""
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr

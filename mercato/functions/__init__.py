"""Column-level building blocks: numeric helpers, time parsing and classifiers."""

from mercato.functions.classify import (
    customer_segment,
    delivery_performance,
    ladder,
    lookup,
    order_rating_category,
    payment_term_category,
    product_rating_category,
    region,
    sales_category,
    seller_tier,
    sentiment,
)
from mercato.functions.numeric import cents, count_if, money_sum, nan_to_null, pct, round2, safe_ratio
from mercato.functions.timeparse import date_key, days_between, parse_failed, parse_timestamp, whole_days

__all__ = [
    "cents",
    "count_if",
    "customer_segment",
    "date_key",
    "days_between",
    "delivery_performance",
    "ladder",
    "lookup",
    "money_sum",
    "nan_to_null",
    "order_rating_category",
    "parse_failed",
    "parse_timestamp",
    "payment_term_category",
    "pct",
    "product_rating_category",
    "region",
    "round2",
    "safe_ratio",
    "sales_category",
    "seller_tier",
    "sentiment",
    "whole_days",
]

"""Declared schemas and column rules of the nine raw marketplace extracts.

Timestamps arrive as text and are parsed by the staging models, so the raw
schemas declare them as strings.  Column names and order follow the extracts,
including the misspelt ``*_lenght`` product columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S), ("payment_installments", L),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _schema(("product_category_name", S), ("product_category_name_english", S)),
}

# The nine sources in the order the landing and profiling jobs walk them.
SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Text columns that hold timestamps, per table.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Accepted values of the two enumerated source columns.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Declared source rules: (table, column, check, accepted values or None).
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    "customers": ("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": ("product_id",),
    "order_payments": ("order_id", "payment_sequential", "payment_installments", "payment_value"),
    "order_reviews": ("review_id", "order_id", "review_score", "review_creation_date"),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_headers", "order_id"),
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("category_translation", "product_category_name"),
)
ACCEPTED_VALUES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("order_headers", "order_status", ORDER_STATUSES),
    ("order_payments", "payment_type", PAYMENT_TYPES),
)


def source_rules() -> list[tuple[str, str, str, tuple[str, ...] | None]]:
    """All 42 declared rules as (table, column, check, accepted values)."""
    rules: list[tuple[str, str, str, tuple[str, ...] | None]] = []
    for table, cols in NOT_NULL_COLUMNS.items():
        rules += [(table, c, "not_null", None) for c in cols]
    rules += [(t, c, "unique", None) for t, c in UNIQUE_COLUMNS]
    rules += [(t, c, "accepted_values", vals) for t, c, vals in ACCEPTED_VALUES]
    return rules


# Foreign keys, child to parent: (child table, child column, parent table, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)

"""Small hand-made source tables shared by tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw source table from partial rows; missing columns are NULL."""
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def worked_example(spark: SparkSession) -> dict[str, DataFrame]:
    """Three customers, two sellers, three products, three orders, three lines, four payments, three reviews."""
    def ts(text):
        return f"2018-{text}"

    return {
        "customers": frame(spark, "customers", [
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP", "customer_city": "x", "customer_zip_code_prefix": "01001"},
            {"customer_id": "c2", "customer_unique_id": "u2", "customer_state": "rj", "customer_city": "y", "customer_zip_code_prefix": "02002"},
            {"customer_id": "c3", "customer_unique_id": "u3", "customer_state": "AM", "customer_city": "z", "customer_zip_code_prefix": "03003"},
        ]),
        "sellers": frame(spark, "sellers", [
            {"seller_id": "s1", "seller_state": "SP", "seller_city": "a", "seller_zip_code_prefix": "04004"},
            {"seller_id": "s2", "seller_state": "XX", "seller_city": "b", "seller_zip_code_prefix": "05005"},
        ]),
        "products": frame(spark, "products", [
            {"product_id": "p1", "product_category_name": "toys", "product_photos_qty": 1, "product_weight_g": 500,
             "product_length_cm": 20, "product_height_cm": 10, "product_width_cm": 5},
            {"product_id": "p2", "product_category_name": None, "product_photos_qty": 4, "product_weight_g": 100,
             "product_length_cm": 10, "product_height_cm": None, "product_width_cm": 10},
            {"product_id": "p3", "product_category_name": "books", "product_photos_qty": 2, "product_weight_g": 300,
             "product_length_cm": 10, "product_height_cm": 10, "product_width_cm": 10},
        ]),
        "order_headers": frame(spark, "order_headers", [
            {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": ts("01-01 10:00:00"),
             "order_delivered_customer_date": ts("01-08 15:00:00"), "order_estimated_delivery_date": ts("01-10 00:00:00")},
            {"order_id": "o2", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": ts("02-01 23:00:00"),
             "order_delivered_customer_date": ts("02-10 09:00:00"), "order_estimated_delivery_date": ts("02-10 00:00:00")},
            {"order_id": "o3", "customer_id": "c2", "order_status": "canceled", "order_purchase_timestamp": ts("03-01 08:00:00"),
             "order_delivered_customer_date": None, "order_estimated_delivery_date": ts("03-20 00:00:00")},
        ]),
        "order_items": frame(spark, "order_items", [
            {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": 100.0, "freight_value": 10.0},
            {"order_id": "o1", "order_item_id": 2, "product_id": "p1", "seller_id": "s1", "price": 100.0, "freight_value": 10.0},
            {"order_id": "o2", "order_item_id": 1, "product_id": "p2", "seller_id": "s1", "price": 280.0, "freight_value": None},
        ]),
        "order_payments": frame(spark, "order_payments", [
            {"order_id": "o1", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 3, "payment_value": 200.0},
            {"order_id": "o1", "payment_sequential": 2, "payment_type": "voucher", "payment_installments": 1, "payment_value": 20.0},
            {"order_id": "o2", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": 280.0},
            {"order_id": "o3", "payment_sequential": 1, "payment_type": "not_defined", "payment_installments": 1, "payment_value": 0.0},
        ]),
        "order_reviews": frame(spark, "order_reviews", [
            {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_creation_date": ts("01-09 00:00:00")},
            {"review_id": "r2", "order_id": "o1", "review_score": 4, "review_creation_date": ts("01-09 00:00:00")},
            {"review_id": "r3", "order_id": "o3", "review_score": 1, "review_creation_date": ts("03-02 00:00:00")},
        ]),
    }

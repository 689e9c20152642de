"""Jobs that run the analyses over a folder of source tables.

Each job composes the staged models and marts it needs and applies one
analysis from :mod:`mercato.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import logistics, markets, reports, settlement
from mercato.operators.staging import ORDER_TIMES
from mercato.plans.context import Models
from mercato.plans.models import dim_customers_frame, dim_sellers_frame, fct_orders_frame


def rfm_segments_job(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2018, 10, 18)) -> DataFrame:
    """Recency, frequency and spend scores per person, with VIP flag."""
    return reports.rfm_segments(fct_orders_frame(Models(spark, source_dir)), as_of)


def person_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value per person (customer_unique_id) rather than per account."""
    return reports.person_lifetime_value(fct_orders_frame(Models(spark, source_dir)))


def delivery_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery time, lateness and on-time share per customer region."""
    return reports.delivery_by_region(fct_orders_frame(Models(spark, source_dir)))


def sales_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, order value and payments per customer region and state."""
    return reports.sales_by_region(fct_orders_frame(Models(spark, source_dir)))


def sales_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, order value, delivery time and on-time share."""
    return reports.sales_by_month(fct_orders_frame(Models(spark, source_dir)))


def top_sellers_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue."""
    return reports.top_sellers(dim_sellers_frame(Models(spark, source_dir)), k)


def payment_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, value and success rate per payment type."""
    m = Models(spark, source_dir)
    return reports.payment_performance(m.stg_payments, m.stg_orders)


def _order_states(m: Models) -> DataFrame:
    """Order rows with their customer's upper-cased state (NULL for unknown customers)."""
    return m.stg_orders.select("order_id", "customer_id").join(
        m.stg_customers.select("customer_id", "customer_state"), "customer_id", "left"
    )


def _line_categories(m: Models) -> DataFrame:
    """Staged lines with their product's category (NULL for unknown products)."""
    return m.stg_order_items.select("order_id", "product_id").join(
        m.stg_products.select("product_id", "product_category_name"), "product_id", "left"
    )


def top_categories_by_state_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling categories per customer state, with English names."""
    m = Models(spark, source_dir)
    return reports.top_categories_by_state(_line_categories(m), _order_states(m), m.raw("category_translation"), k)


def category_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and ratings per product category with English names."""
    m = Models(spark, source_dir)
    return reports.category_performance(m.stg_products, m.stg_order_items, m.stg_reviews, m.raw("category_translation"))


def segment_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and lifetime value per region and value segment."""
    return reports.segment_summary(dim_customers_frame(Models(spark, source_dir)))


def seller_delivery_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers and revenue per delivery class and volume tier."""
    return reports.seller_delivery_bands(dim_sellers_frame(Models(spark, source_dir)))


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension over the purchase range."""
    return reports.dim_date(Models(spark, source_dir).stg_orders)


def item_surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashed customer, seller and product keys and a date key per order line."""
    m = Models(spark, source_dir)
    return reports.item_surrogate_keys(m.stg_order_items, m.stg_orders)


def orders_to_utc_job(spark: SparkSession, source_dir: str, zone: str = "-03:00") -> DataFrame:
    """Order times shifted from local wall clock at ``zone`` to UTC."""
    orders = Models(spark, source_dir).stg_orders.select("order_id", *ORDER_TIMES)
    return reports.to_utc(orders, ORDER_TIMES, zone)


def impute_coordinates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation rows with missing coordinates filled from their (state, city) mean."""
    return reports.impute_coordinates(Models(spark, source_dir).raw("geolocation"))


def late_reviews_job(spark: SparkSession, source_dir: str, days: int = 60) -> DataFrame:
    """Reviews written more than ``days`` days after delivery."""
    m = Models(spark, source_dir)
    return reports.late_reviews(m.stg_reviews, m.stg_orders, days)


def zip_centroids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean location per zip prefix."""
    return reports.zip_centroids(Models(spark, source_dir).raw("geolocation"))


def review_response_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how fast sellers answer reviews, per sentiment."""
    return reports.review_response_times(Models(spark, source_dir).stg_reviews)


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid per order against what its lines cost."""
    m = Models(spark, source_dir)
    return settlement.payment_reconciliation(m.stg_orders, m.stg_order_items, m.stg_payments)


def seller_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per seller in BRL and US dollars."""
    m = Models(spark, source_dir)
    return settlement.seller_statements(m.stg_order_items, m.stg_orders, m.raw("exchange_rates"))


def shipping_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, freight and delivery time between seller and customer states."""
    m = Models(spark, source_dir)
    return logistics.shipping_routes(m.stg_order_items, m.stg_orders, m.stg_sellers, m.stg_customers, m.raw("geolocation"))


def late_delivery_causes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, whether late deliveries come from the seller or the carrier."""
    m = Models(spark, source_dir)
    return logistics.late_delivery_causes(m.stg_order_items, m.stg_orders)


def order_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and overdue orders per day and customer region."""
    return logistics.order_backlog(Models(spark, source_dir).int_orders_enhanced)


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many persons of each first-purchase month buy again later."""
    return markets.customer_retention(fct_orders_frame(Models(spark, source_dir)))


def city_markets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, sellers, orders and sales per city."""
    m = Models(spark, source_dir)
    return markets.city_markets(m.raw("customers"), m.raw("sellers"), m.stg_orders, m.stg_order_items, m.raw("geolocation"))

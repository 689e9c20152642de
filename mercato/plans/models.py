"""Jobs that build the warehouse models from a folder of source tables.

Each job takes a session and the source folder and returns the model as a
DataFrame.  Marts are written to the shared folder (replacing earlier contents)
and returned as read back, which also cuts their lineage.

Marts are fed the narrowest inputs that give the same rows: when a dimension
only needs order columns that ``stg_orders`` already has, it reads that instead
of ``int_orders_enhanced``, whose extra joins are 1:1 because customers,
products and sellers are unique on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import marts
from mercato.plans.context import Models, source_job_dir, write_table


def _stored(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{source_job_dir(spark, 'marts', source_dir)}/{name}")


def stg_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers with region."""
    return Models(spark, source_dir).stg_customers


def stg_customers_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with region looked up from the raw state (literal letter-case mode)."""
    return Models(spark, source_dir, literal_case=True).stg_customers


def stg_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sellers with region."""
    return Models(spark, source_dir).stg_sellers


def stg_sellers_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with region looked up from the raw state (literal letter-case mode)."""
    return Models(spark, source_dir, literal_case=True).stg_sellers


def stg_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders with parsed times, lateness and on-time flag."""
    return Models(spark, source_dir).stg_orders


def stg_orders_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the on-time test on the raw status (literal letter-case mode)."""
    return Models(spark, source_dir, literal_case=True).stg_orders


def stg_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with line cost and invalid-value flag."""
    return Models(spark, source_dir).stg_order_items


def stg_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive payments with lower-cased type and term class."""
    return Models(spark, source_dir).stg_payments


def stg_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with volume and incomplete flag."""
    return Models(spark, source_dir).stg_products


def stg_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with sentiment and response time."""
    return Models(spark, source_dir).stg_reviews


def int_orders_enhanced_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with customer attributes, payment totals and days to delivery."""
    return Models(spark, source_dir).int_orders_enhanced


def int_order_items_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with product and seller attributes."""
    return Models(spark, source_dir).int_order_items_enriched


def order_value_on_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: its worth (lines and exact total) and whether it arrived on time."""
    m = Models(spark, source_dir)
    return marts.order_value_on_time(m.stg_orders, m.stg_order_items)


def fct_orders_frame(m: Models) -> DataFrame:
    """The order fact as a plan over the staged models of ``m``."""
    return marts.fct_orders(m.int_orders_enhanced, m.stg_order_items, m.stg_reviews, at=m.at)


def dim_customers_frame(m: Models) -> DataFrame:
    """The customer dimension as a plan over the staged models of ``m``."""
    return marts.dim_customers(
        m.stg_customers, m.stg_orders, m.stg_order_items, m.stg_reviews, literal_case=m.literal_case, at=m.at
    )


def dim_products_frame(m: Models) -> DataFrame:
    """The product dimension as a plan over the staged models of ``m``."""
    return marts.dim_products(m.stg_products, m.stg_order_items, m.stg_reviews, at=m.at)


def dim_sellers_frame(m: Models) -> DataFrame:
    """The seller dimension as a plan over the staged models of ``m``."""
    return marts.dim_sellers(m.stg_sellers, m.stg_products, m.stg_orders, m.stg_order_items, m.stg_reviews, at=m.at)


def fct_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the order fact."""
    return _stored(spark, source_dir, "fct_orders", fct_orders_frame(Models(spark, source_dir)))


def dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the customer dimension."""
    return _stored(spark, source_dir, "dim_customers", dim_customers_frame(Models(spark, source_dir)))


def dim_customers_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension in literal letter-case mode, for parity checks."""
    return dim_customers_frame(Models(spark, source_dir, literal_case=True))


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the product dimension."""
    return _stored(spark, source_dir, "dim_products", dim_products_frame(Models(spark, source_dir)))


def dim_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the seller dimension."""
    return _stored(spark, source_dir, "dim_sellers", dim_sellers_frame(Models(spark, source_dir)))


def dim_sellers_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension in literal letter-case mode, for parity checks."""
    return dim_sellers_frame(Models(spark, source_dir, literal_case=True))

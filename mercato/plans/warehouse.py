"""Building the thirteen warehouse tables and rebuilding chosen ones.

The models form a fixed dependency order: staging from the sources, then the
two enriched tables, then the fact and the three dimensions.  Each model is
written as Parquet to ``<out>/<model>``, replacing earlier contents in full,
and later models read their inputs back from those stored tables, so every
stage starts from materialised data rather than a growing lineage and a rerun
after a failure rebuilds from the same inputs.  No step removes repeated keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import checks, enrich, marts, staging
from mercato.plans.context import run_concurrently, source_job_dir, write_counted
from mercato.sources.schemas import ORDER_STATUSES, PAYMENT_TYPES
from mercato.sources.tables import read_table

# model -> (inputs, builder); inputs are source tables for staging, stored models otherwise.
MODELS: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "stg_customers": (("customers",), staging.stg_customers),
    "stg_sellers": (("sellers",), staging.stg_sellers),
    "stg_orders": (("order_headers",), staging.stg_orders),
    "stg_order_items": (("order_items",), staging.stg_order_items),
    "stg_payments": (("order_payments",), staging.stg_payments),
    "stg_products": (("products",), staging.stg_products),
    "stg_reviews": (("order_reviews",), staging.stg_reviews),
    "int_orders_enhanced": (("stg_orders", "stg_customers", "stg_payments"), enrich.int_orders_enhanced),
    "int_order_items_enriched": (("stg_order_items", "stg_products", "stg_sellers"), enrich.int_order_items_enriched),
    "fct_orders": (("int_orders_enhanced", "int_order_items_enriched", "stg_reviews"), marts.fct_orders),
    "dim_customers": (
        ("stg_customers", "int_orders_enhanced", "int_order_items_enriched", "stg_reviews"),
        marts.dim_customers,
    ),
    "dim_products": (("stg_products", "int_order_items_enriched", "stg_reviews"), marts.dim_products),
    "dim_sellers": (
        ("stg_sellers", "stg_products", "int_orders_enhanced", "int_order_items_enriched", "stg_reviews"),
        marts.dim_sellers,
    ),
}
MODEL_ORDER: tuple[str, ...] = tuple(MODELS)
Reader = Callable[[str], DataFrame]

# Rules that the built tables should meet, in the form that ``run_checks`` takes.
KEYS = {"fct_orders": "order_id", "dim_customers": "customer_id", "dim_products": "product_id", "dim_sellers": "seller_id"}
WAREHOUSE_RULES: tuple[tuple[str, str, str, tuple[str, ...] | None], ...] = (
    *[(table, key, check, None) for table, key in KEYS.items() for check in ("not_null", "unique")],
    ("fct_orders", "customer_id", "relationships", ("dim_customers", "customer_id")),
    ("int_order_items_enriched", "order_id", "relationships", ("fct_orders", "order_id")),
    ("int_order_items_enriched", "product_id", "relationships", ("dim_products", "product_id")),
    ("int_order_items_enriched", "seller_id", "relationships", ("dim_sellers", "seller_id")),
    ("stg_payments", "order_id", "relationships", ("fct_orders", "order_id")),
    ("stg_reviews", "order_id", "relationships", ("fct_orders", "order_id")),
    ("fct_orders", "order_status", "accepted_values", tuple(status.upper() for status in ORDER_STATUSES)),
    ("stg_payments", "payment_type", "accepted_values", PAYMENT_TYPES),
)


def _input(spark: SparkSession, read: Reader, out: str, name: str, built: Mapping[str, DataFrame]) -> DataFrame:
    if name in MODELS:
        return built[name] if name in built else spark.read.parquet(f"{out}/{name}")
    return read(name)


def _level(model: str) -> int:
    inputs, _ = MODELS[model]
    return 1 + max((_level(i) for i in inputs if i in MODELS), default=-1)


def build_models(
    spark: SparkSession, source_dir: str | Reader, out: str, names: Sequence[str], workers: int = 4
) -> DataFrame:
    """Build ``names`` in dependency order from stored upstream tables; return (model_name, rows).

    The sources are Parquet tables in the folder ``source_dir``, or whatever it returns for their
    names if it is a function.

    Models of the same dependency level (the seven staging tables, the two
    enriched tables, the four marts) are independent and are written as
    concurrent Spark jobs from up to ``workers`` threads.  Unknown names fail
    before anything is written.
    """
    unknown = [n for n in names if n not in MODELS]
    if unknown:
        raise ValueError(f"unknown models: {', '.join(unknown)}")
    wanted = [m for m in MODEL_ORDER if m in set(names)]
    read = source_dir if callable(source_dir) else lambda name: read_table(spark, source_dir, name)
    built: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def build(model: str):
        inputs, builder = MODELS[model]
        df = builder(*[_input(spark, read, out, i, built) for i in inputs])
        return write_counted(df, f"{out}/{model}")

    for level in sorted({_level(m) for m in wanted}):
        batch = [m for m in wanted if _level(m) == level]
        for model, (stored, rows) in zip(batch, run_concurrently([lambda m=m: build(m) for m in batch], workers)):
            built[model] = stored
            counts[model] = rows
    return spark.createDataFrame([(m, counts[m]) for m in wanted], "model_name string, rows bigint")


def build_warehouse(
    spark: SparkSession, source_dir: str | Reader, out: str, select: Iterable[str] | None = None
) -> DataFrame:
    """Build all thirteen models (or the ones in ``select``) under ``out``."""
    return build_models(spark, source_dir, out, list(select) if select is not None else list(MODEL_ORDER))


def build_selected(spark: SparkSession, source_dir: str, out: str, names: Sequence[str]) -> DataFrame:
    """Rebuild only ``names``; every other stored table under ``out`` is left as it is."""
    return build_models(spark, source_dir, out, names)


def warehouse_tests(spark: SparkSession, out: str, fail_fast: bool = False) -> DataFrame:
    """Test the tables stored under ``out``: filled and unique keys, foreign keys that resolve, accepted values."""
    names = {rule[0] for rule in WAREHOUSE_RULES}
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in sorted(names)}
    return checks.run_checks(tables, WAREHOUSE_RULES, fail_fast=fail_fast)


def build_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all thirteen tables into the shared warehouse folder and report their row counts."""
    return build_warehouse(spark, source_dir, source_job_dir(spark, "warehouse", source_dir))


def warehouse_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse of a source folder and test its stored tables."""
    out = source_job_dir(spark, "tested_warehouse", source_dir)
    build_warehouse(spark, source_dir, out)
    return warehouse_tests(spark, out)


__all__ = ["MODEL_ORDER", "MODELS", "build_models", "build_selected", "build_warehouse", "build_warehouse_job", "warehouse_tests",
           "warehouse_tests_job"]

"""Storing tables, and lazy access to the staged models of a source folder.

Jobs that store tables (the warehouse, quarantine, typed copies, the landed
raw zone) write below the shared folder of :mod:`mercato.workspace`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.operators import enrich, staging
from mercato.sources.tables import read_table
from mercato.workspace import job_dir, run_concurrently, shared_dir, source_job_dir

__all__ = ["Models", "job_dir", "run_concurrently", "shared_dir", "source_job_dir", "write_counted", "write_table"]


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing earlier contents in full, and read it back.

    Most of a table is hexadecimal ids, which Zstandard stores in about half the space that Snappy takes.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store ``df`` like :func:`write_table` and count its rows on the same pass."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    stored = write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return stored, int(obs.get["rows"])


class Models:
    """Lazily composed staged and enriched models over one source folder.

    Each property builds its DataFrame once per instance (a plan, not a cache),
    so a job composes only the models it uses.  ``literal_case`` selects the
    literal letter-case comparisons (raw status and state against upper-case codes).
    ``tables`` holds source tables to use instead of those in the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        literal_case: bool = False,
        at=None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.literal_case = literal_case
        self.at = at
        self.tables = dict(tables or {})
        self._memo: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return self.tables[table] if table in self.tables else read_table(self.spark, self.source_dir, table)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def stg_customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: staging.stg_customers(self.raw("customers"), self.literal_case, self.at))

    @property
    def stg_sellers(self) -> DataFrame:
        return self._get("stg_sellers", lambda: staging.stg_sellers(self.raw("sellers"), self.literal_case, self.at))

    @property
    def stg_orders(self) -> DataFrame:
        return self._get("stg_orders", lambda: staging.stg_orders(self.raw("order_headers"), self.literal_case, self.at))

    @property
    def stg_order_items(self) -> DataFrame:
        return self._get("stg_order_items", lambda: staging.stg_order_items(self.raw("order_items"), self.at))

    @property
    def stg_payments(self) -> DataFrame:
        return self._get("stg_payments", lambda: staging.stg_payments(self.raw("order_payments"), self.at))

    @property
    def stg_products(self) -> DataFrame:
        return self._get("stg_products", lambda: staging.stg_products(self.raw("products"), self.at))

    @property
    def stg_reviews(self) -> DataFrame:
        return self._get("stg_reviews", lambda: staging.stg_reviews(self.raw("order_reviews"), self.at))

    @property
    def int_orders_enhanced(self) -> DataFrame:
        return self._get(
            "int_orders_enhanced",
            lambda: enrich.int_orders_enhanced(self.stg_orders, self.stg_customers, self.stg_payments),
        )

    @property
    def int_order_items_enriched(self) -> DataFrame:
        return self._get(
            "int_order_items_enriched",
            lambda: enrich.int_order_items_enriched(self.stg_order_items, self.stg_products, self.stg_sellers),
        )

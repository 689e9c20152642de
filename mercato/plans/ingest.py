"""Jobs that land the sources into the raw zone and take stock of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans.context import source_job_dir
from mercato.sources.inventory import source_inventory
from mercato.sources.landing import land_all


def land_raw_extracts_job(spark: SparkSession, source_dir: str, load_date: str | None = None) -> DataFrame:
    """Land all nine sources for ``load_date`` (default today) into the shared raw zone."""
    return land_all(spark, source_dir, source_job_dir(spark, "raw", source_dir), load_date)


def source_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence, rows, columns and size of the nine expected sources, saved with totals."""
    return source_inventory(spark, source_dir, out=source_job_dir(spark, "inventory", source_dir))

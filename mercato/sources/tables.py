"""Reading the source tables from a folder of Parquet extracts.

A source folder holds one Parquet table per source, named ``<table>.parquet``
(a file or a directory of part files).  Reads are lazy; Catalyst prunes the
columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import SOURCE_TABLES


def table_path(root: str, table: str) -> str:
    """Location of one source table under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(root, table))


def read_tables(spark: SparkSession, root: str, tables: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Several source tables by name."""
    return {t: read_table(spark, root, t) for t in tables}


def register_sources(spark: SparkSession, root: str, tables: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Expose the sources as temporary views under their own names, replacing earlier ones."""
    frames = read_tables(spark, root, tables)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames

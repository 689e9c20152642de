"""Which expected source tables are present and readable, and how big they are.

Presence and stored size come from one listing of the source folder (file
names and lengths only; contents are not read).  Row counts come from each
readable table's own scan, which Parquet answers from its footers.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.schemas import SOURCE_TABLES
from mercato.sources.tables import read_table

INVENTORY_SCHEMA = "table_name string, status string, rows bigint, columns bigint, size_mb double"


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, bytes) per file below ``folder``; the table is the first path part without '.parquet'."""
    root = folder.rstrip("/")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    local = root.split(":", 1)[-1] if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", root) else root
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(local.rstrip("/")) + "/", "")
    first = F.regexp_extract(rel, r"^([^/]+)", 1)
    return listing.select(F.regexp_replace(first, r"\.parquet$", "").alias("table_name"), F.col("length").alias("bytes"))


def stored_names(paths: Iterable[str], folder: str) -> set[str]:
    """Table names of the given files below ``folder``, empty files included."""
    last = folder.rstrip("/").rpartition("/")[2]
    return {unquote(p).rpartition(f"/{last}/")[2].split("/")[0].removesuffix(".parquet") for p in paths}


def missing_sources(spark: SparkSession, folder: str, expected: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """Each expected table name with ``present`` true or false (names matched exactly)."""
    names = spark.createDataFrame([(n,) for n in expected], "table_name string")
    found = stored_names(stored_files(spark, folder).inputFiles(), folder)
    return names.select("table_name", F.col("table_name").isin(*found).alias("present"))


def source_inventory(
    spark: SparkSession, folder: str, expected: Iterable[str] = SOURCE_TABLES, out: str | None = None
) -> DataFrame:
    """Per expected table: status ('ok', 'missing', 'error'), rows, columns and size in MiB.

    rows, columns and size are NULL unless the table is 'ok'.  A folder that
    cannot be listed makes every table 'missing'.  With ``out``,
    the inventory and its totals over the 'ok' tables are saved there as JSON.
    """
    expected = list(expected)
    try:
        files = stored_files(spark, folder)
        sizes = dict.fromkeys(stored_names(files.inputFiles(), folder), 0)
        sizes |= {r.table_name: int(r.bytes) for r in files.groupBy("table_name").agg(F.sum("bytes").alias("bytes")).collect()}
    except Exception:
        sizes = {}
    rows = []
    for name in expected:
        if name not in sizes:
            rows.append((name, "missing", None, None, None))
            continue
        try:
            df = read_table(spark, folder, name)
            rows.append((name, "ok", df.count(), len(df.columns), sizes[name] / 1048576.0))
        except Exception:
            rows.append((name, "error", None, None, None))
    inventory = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    if out:
        inventory.coalesce(1).write.mode("overwrite").json(f"{out}/tables")
        ok = inventory.where(F.col("status") == "ok")
        ok.agg(
            F.count(F.lit(1)).alias("tables_ok"),
            F.sum("rows").alias("total_rows"),
            F.sum("size_mb").alias("total_size_mb"),
        ).withColumn("generated_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))).coalesce(1).write.mode(
            "overwrite"
        ).json(f"{out}/totals")
    return inventory

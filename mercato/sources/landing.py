"""The raw landing zone: source tables stored under load-date partitions.

Each table lands as compressed Parquet under
``<root>/<table>/year=YYYY/month=MM/day=DD``.  A load overwrites its date's
folder and nothing else; an empty table leaves a file without rows there.  Parquet
keeps text byte for byte, keeps NULL apart from empty text and stays splittable,
unlike gzip-compressed CSV.  Row counts are observed on the writing pass itself.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.functions.timeparse import parse_timestamp
from mercato.workspace import run_concurrently
from mercato.sources.schemas import SCHEMAS, SOURCE_TABLES, TIMESTAMP_COLUMNS
from mercato.sources.tables import read_table

RESULT_SCHEMA = "table_name string, status string, rows_written bigint, message string"


def validate_load_date(load_date: str) -> dt.date:
    """The date of a ``YYYY-MM-DD`` text with zero padding; ValueError otherwise."""
    if not isinstance(load_date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", load_date):
        raise ValueError(f"load date must be YYYY-MM-DD, got {load_date!r}")
    return dt.date.fromisoformat(load_date)


def date_folder(root: str, table: str, day: dt.date) -> str:
    """Folder of one table's load on ``day``."""
    return f"{root.rstrip('/')}/{table}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def land_raw(df: DataFrame, root: str, table: str, load_date: str, compression: str = "gzip") -> int:
    """Store ``df`` under ``root/table`` for ``load_date``, replacing only that date; return rows written."""
    day = validate_load_date(load_date)
    obs = Observation(f"land_{table}_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").option("compression", compression).parquet(date_folder(root, table, day))
    return int(obs.get["rows"])


def folder_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size in bytes of the files below ``paths`` (file listing only, contents not read)."""
    if not paths:
        return 0
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    total = listing.agg(F.sum("length")).first()[0]
    return int(total or 0)


def land_all(
    spark: SparkSession,
    source_dir: str,
    root: str,
    load_date: str | None = None,
    tables: Iterable[str] = SOURCE_TABLES,
    workers: int = 4,
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> DataFrame:
    """Land every source table for ``load_date`` (default today) and write a load manifest.

    ``read`` reads a table of ``source_dir``, Parquet by default.  The date is checked before anything is written.  A table that fails does
    not stop the others; tables are written as concurrent Spark jobs from up to
    ``workers`` threads.  Returns one row per table: status 'uploaded' or
    'failed', rows written (NULL when failed) and a message.  The manifest
    (load date, destination, total_files, successful_uploads,
    failed_uploads, total_size_mb of the successes) is written as JSON to
    ``root/_manifests/load_date=<date>``.
    """
    load_date = load_date or dt.date.today().isoformat()
    day = validate_load_date(load_date)

    def land_one(table: str) -> tuple:
        try:
            rows = land_raw(read(spark, source_dir, table), root, table, load_date)
            return (table, "uploaded", rows, f"landed {rows} rows in {date_folder(root, table, day)}")
        except Exception as err:
            return (table, "failed", None, str(err))

    results = run_concurrently([lambda t=t: land_one(t) for t in tables], workers)
    load_manifest(spark, results, root, load_date).coalesce(1).write.mode("overwrite").json(
        f"{root.rstrip('/')}/_manifests/load_date={load_date}"
    )
    return spark.createDataFrame(results, RESULT_SCHEMA)


def load_manifest(spark: SparkSession, results: list[tuple], root: str, load_date: str) -> DataFrame:
    """One row describing a landing run: date, time, destination, file counts and size of the successes."""
    day = validate_load_date(load_date)
    landed = [date_folder(root, t, day) for t, status, _, _ in results if status == "uploaded"]
    return spark.createDataFrame(
        [
            (
                load_date,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                root,
                len(results),
                len(landed),
                len(results) - len(landed),
                folder_bytes(spark, landed) / 1048576.0,
            )
        ],
        "load_date string, load_time timestamp_ntz, destination string, total_files int, "
        "successful_uploads int, failed_uploads int, total_size_mb double",
    )


def landed_table(spark: SparkSession, root: str, table: str, load_date: str) -> DataFrame:
    """The rows that one load of a table left, as delivered: text is not parsed."""
    day = validate_load_date(load_date)
    folder = spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    return folder.parquet(date_folder(root, table, day))


def landed_dates(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """Load dates present for ``table``, from the folder listing."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{table}")
    pattern = r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"
    parts = listing.select(
        F.regexp_extract("path", pattern, 1).alias("y"),
        F.regexp_extract("path", pattern, 2).alias("m"),
        F.regexp_extract("path", pattern, 3).alias("d"),
    ).where(F.col("y") != "").distinct()
    return sorted(dt.date(int(r.y), int(r.m), int(r.d)) for r in parts.collect())


def read_landed(spark: SparkSession, root: str, table: str, mode: str = "latest") -> DataFrame:
    """Read a landed table with its declared schema and parsed timestamps, plus ``load_date``.

    ``mode`` is 'latest' (default), one 'YYYY-MM-DD' date, or 'all'.  A dated
    read filters on the partition columns, so only that date's folder is
    scanned.
    """
    base = spark.read.option("basePath", f"{root.rstrip('/')}/{table}").parquet(f"{root.rstrip('/')}/{table}")
    load_date = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    if mode != "all":
        if mode == "latest":
            dates = landed_dates(spark, root, table)
            if not dates:
                raise FileNotFoundError(f"nothing landed for {table} under {root}")
            day = dates[-1]
        else:
            day = validate_load_date(mode)
        base = base.where(
            (F.col("year").cast("int") == day.year)
            & (F.col("month").cast("int") == day.month)
            & (F.col("day").cast("int") == day.day)
        )
    ts = set(TIMESTAMP_COLUMNS.get(table, ()))
    cols = [
        parse_timestamp(f.name).alias(f.name) if f.name in ts else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[table].fields
    ]
    return base.select(*cols, load_date.alias("load_date"))

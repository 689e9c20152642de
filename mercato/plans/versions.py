"""Tables that are replaced while they are in use.

Each state of the tables is written to a folder of its own, and a line in a log makes it the
current one.  Readers keep the state they started with, and a job that fails before
the last step leaves the earlier state in place.  Earlier states stay on disk until
somebody removes their folders.  One job at a time may replace them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mercato.workspace import run_concurrently

LOG = "number long, folder string"


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        last = spark.read.schema(LOG).json(f"{root}/log").orderBy("number", ascending=False).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return (last["number"], last["folder"]) if last else None


def current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current state of one table, None if there is none yet."""
    latest = _latest(spark, root)
    return spark.read.parquet(f"{root}/{latest[1]}/{name}") if latest else None


def replace(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Write new states of all ``tables`` and make them current together."""
    latest = _latest(spark, root)
    number = latest[0] + 1 if latest else 1
    folder = f"{number:06d}-{uuid.uuid4().hex[:8]}"
    run_concurrently([lambda n=n, df=df: df.write.parquet(f"{root}/{folder}/{n}") for n, df in tables.items()])
    spark.createDataFrame([(number, folder)], LOG).coalesce(1).write.mode("append").json(f"{root}/log")

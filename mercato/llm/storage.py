"""Storing intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercato.workspace import job_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FEW = 2000  # rows that pass between Spark and Python at a time, as texts can be long


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder below the shared folder and read it back.

    Cuts the lineage, survives lost executors, and gives later joins the real
    size of the table to plan with.
    """
    spark = frame.sparkSession
    path = job_dir(spark, name)
    rows = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, FEW)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return spark.read.schema(frame.schema).parquet(path)

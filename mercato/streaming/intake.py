"""Land extract files as they arrive, each batch exactly once.

Structured Streaming's file source remembers in its checkpoint which files it has
taken.  Every batch has a folder of its own below its load date in the raw zone, named for the
stream and the batch number.  A batch that is delivered again after a failure overwrites
that folder, on the load date it was first given, so nothing is lost or doubled.
Streamed batches and whole loads of other dates are read together; a whole load
replaces everything of its date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.timeparse import parse_timestamp
from mercato.sources.csv import CSV_OPTIONS
from mercato.sources.landing import date_folder
from mercato.sources.schemas import SCHEMAS


def _arrival_date(spark: SparkSession, record: str) -> dt.date:
    """The date on which a batch first arrived, noted in the folder ``record``."""
    try:
        noted = spark.read.schema("load_date date").json(record).first()
        if noted:
            return noted["load_date"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    today = dt.date.today()
    spark.createDataFrame([(today,)], "load_date date").coalesce(1).write.mode("overwrite").json(record)
    return today


def intake_extracts(
    spark: SparkSession,
    incoming: str,
    table: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    file_format: str = "csv",
    files_per_batch: int = 1000,
    also: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Start landing the extract files of ``table`` that appear in ``incoming``; returns the running query.

    With ``available_now`` the query ends when it has taken all files present, for scheduled
    runs.  ``also`` is called with the rows and the name of every batch, after it has landed; it may be
    called again for the same batch.
    """
    stream_name = hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()[:8]

    def land(batch: DataFrame, number: int) -> None:
        name = f"stream-{stream_name}-{number:08d}"
        day = _arrival_date(batch.sparkSession, f"{root.rstrip('/')}/_batches/{table}/{name}")
        folder = f"{date_folder(root, table, day)}/{name}"
        batch.write.mode("overwrite").option("compression", "gzip").parquet(folder)
        if also:
            also(batch.sparkSession.read.schema(batch.schema).parquet(folder), name)

    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        stream = stream.options(**CSV_OPTIONS)
    writer = stream.format(file_format).load(incoming).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def order_days(orders: DataFrame) -> DataFrame:
    """Raw order rows counted per purchase date, upper-cased status and order."""
    return orders.groupBy(
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"),
        F.upper("order_status").alias("order_status"), "order_id",
    ).agg(F.count(F.lit(1)).alias("landed_rows"))


def intake_orders(
    spark: SparkSession, incoming: str, root: str, checkpoint: str, file_format: str = "csv", files_per_batch: int = 1000
) -> DataFrame:
    """Land the order extracts that have arrived and count all orders that ever did, per purchase date and status.

    Every batch leaves a small table of its orders, so the counts need no earlier extract again.
    An order that arrives in several batches, however late, is one order of its date and status.
    """
    days = f"{root.rstrip('/')}/_order_days"

    def summarise(batch: DataFrame, name: str) -> None:
        order_days(batch).write.mode("overwrite").parquet(f"{days}/{name}")

    intake_extracts(spark, incoming, "order_headers", root, checkpoint, file_format=file_format, files_per_batch=files_per_batch,
                    also=summarise).awaitTermination()
    counted = spark.read.option("recursiveFileLookup", "true").parquet(days)
    per_order = counted.groupBy("purchase_date", "order_status", "order_id").agg(F.sum("landed_rows").alias("landed_rows"))
    return per_order.groupBy("purchase_date", "order_status").agg(
        F.sum("landed_rows").alias("landed_rows"), F.count("order_id").alias("orders"))

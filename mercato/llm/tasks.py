"""Running this package's Python functions inside Spark tasks."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Hand this package to the executors once per application, so that tasks can import it."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        top = __name__.partition(".")[0]
        above = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), top), "zip", above, top)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)


def map_arrow(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow``, with this package on every executor."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)

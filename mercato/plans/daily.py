"""The whole load of one day, from delivered extracts to a tested warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import checks
from mercato.plans.warehouse import build_warehouse, warehouse_tests
from mercato.sources.csv import read_extract
from mercato.sources.landing import land_all, landed_table
from mercato.sources.schemas import SOURCE_TABLES, source_rules

STEPS = "step string, subject string, rows bigint, failures bigint, passed boolean"


def daily_load(spark: SparkSession, extracts: str, raw_zone: str, warehouse: str, load_date: str) -> DataFrame:
    """Land the CSV extracts of a day, test them, build the warehouse from what was landed and test the result.

    Returns one row per step and subject: 'land' per table and 'build' per model
    with their rows, 'source_test' and 'warehouse_test' per rule with its failures.
    Failed tests are reported and do not stop the load; a table that cannot be
    landed does, because the warehouse would be built from a part of the day.
    Loading a date again replaces that date's files and the warehouse tables.
    """
    landed = land_all(spark, extracts, raw_zone, load_date, read=read_extract).collect()
    lost = [f"{row.table_name}: {row.message}" for row in landed if row.status != "uploaded"]
    if lost:
        raise RuntimeError(f"extracts of {load_date} could not be landed: {'; '.join(lost)}")

    tables = {name: landed_table(spark, raw_zone, name, load_date) for name in SOURCE_TABLES}
    source_results = checks.run_checks(tables, source_rules()).collect()
    built = build_warehouse(spark, tables.__getitem__, warehouse).collect()
    warehouse_results = warehouse_tests(spark, warehouse).collect()

    steps = [("land", row.table_name, row.rows_written, None, True) for row in landed]
    steps += [("build", row.model_name, row.rows, None, True) for row in built]
    for step, results in (("source_test", source_results), ("warehouse_test", warehouse_results)):
        steps += [(step, f"{r.table_name}.{r.column_name}.{r.check_name}", None, r.failures, r.passed) for r in results]
    return spark.createDataFrame(steps, STEPS)


def failed_tests(report: DataFrame) -> DataFrame:
    """The tests of a load report that failed, worst first."""
    return report.where(~F.col("passed")).orderBy(F.desc("failures"), "step", "subject")

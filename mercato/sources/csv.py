"""Reading raw CSV extracts, with declared or inferred column types.

The extracts have a header row, quoted fields that may contain line breaks,
and doubled quotes inside quoted text.  A field with nothing in it is NULL; one
with just a pair of quotes is empty text.  Reads are permissive: short rows are
padded with NULL and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",  # what the parser gives for fields without quotes or text, so empty text must differ
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One extract (a file or folder of CSV files) with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).options(**CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The extract ``<folder>/<table>.csv`` with the table's declared schema."""
    return read_source(spark, f"{folder.rstrip('/')}/{table}.csv", table)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """One extract with column types inferred from the data."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV extract in the same dialect (header, quoted, doubled quotes).

    The files are compressed.  Readers take a whole file at a time in any case, as quoted text may hold line breaks.
    """
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("header", "true")
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

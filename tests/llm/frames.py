"""Small document tables for the tests."""

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Documents numbered from 0; keyword lists replace the other columns."""
    ids = columns.get("doc_id", range(len(texts)))
    lang = columns.get("lang", ["en"] * len(texts))
    source = columns.get("source", ["web"] * len(texts))
    rows = [(i, t, a, s, None if t is None else len(t)) for i, t, a, s in zip(ids, texts, lang, source)]
    return spark.createDataFrame(rows, DOCS)

"""Public helpers that the jobs do not call directly."""

import os

from mercato.operators import checks, profiling, typed
from mercato.sources.tables import register_sources
from tests.fixtures import frame


def test_register_sources_exposes_views(spark, sf0001):
    frames = register_sources(spark, sf0001, ["sellers", "customers"])
    assert spark.sql("SELECT count(*) FROM sellers").first()[0] == frames["sellers"].count()
    assert spark.sql("SELECT count(*) FROM customers").first()[0] == frames["customers"].count()


def test_not_null_returns_offending_rows(spark):
    df = spark.createDataFrame([("a", 1.0), (None, float("nan")), (None, None)], "k string, v double")
    assert checks.not_null(df, "k").count() == 2
    assert checks.not_null(df, "v").count() == 1


def test_table_shape(spark, sf0001):
    df = spark.read.parquet(os.path.join(sf0001, "sellers.parquet"))
    row = profiling.table_shape(df, "sellers", size_bytes=2 * 1048576).first()
    assert (row.table_name, row.rows, row.columns, row.size_mb) == ("sellers", df.count(), 4, 2.0)
    assert profiling.table_shape(df, "sellers").first().size_mb is None


def test_parse_report_without_writing(spark):
    df = frame(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_creation_date": "2018-01-01", "review_answer_timestamp": "x"},
        {"review_id": "r2", "order_id": "o2", "review_score": 4, "review_creation_date": None, "review_answer_timestamp": None},
    ])
    report = {r.column_name: (r.rows, r.null_input, r.failures) for r in typed.parse_report(df, "order_reviews").collect()}
    assert report == {"review_creation_date": (2, 1, 0), "review_answer_timestamp": (2, 1, 1)}
    assert typed.parse_report(frame(spark, "sellers", [{"seller_id": "s"}]), "sellers") is None

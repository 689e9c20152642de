"""Landing, landed reads, CSV extracts and the source inventory, on fresh folders."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mercato.sources import csv, inventory, landing
from mercato.sources.schemas import SOURCE_TABLES
from tests.fixtures import frame


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="mercato-test-")


def reviews(spark):
    # Made-up review text with line breaks, quotes, accents, emoji and blanks.
    return frame(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_comment_message": 'linha 1\r\nlinha "2"',
         "review_creation_date": "2018-01-02 00:00:00"},
        {"review_id": "r2", "order_id": "o2", "review_score": 4, "review_comment_message": "  ótimo 👍🏽  ",
         "review_creation_date": "2018-01-03"},
        {"review_id": "r2", "order_id": "o2", "review_score": 4, "review_comment_message": "  ótimo 👍🏽  ",
         "review_creation_date": "2018-01-03"},
        {"review_id": "r3", "order_id": "o3", "review_score": 1, "review_comment_message": "", "review_creation_date": "bad"},
        {"review_id": "r4", "order_id": "o4", "review_score": 2, "review_comment_message": None, "review_creation_date": None},
    ])


def test_reload_replaces_only_that_date(spark, folder):
    df = reviews(spark)
    assert landing.land_raw(df, folder, "order_reviews", "2018-10-01") == 5
    landing.land_raw(df, folder, "order_reviews", "2018-10-02")
    landing.land_raw(df, folder, "order_reviews", "2018-10-02")
    assert landing.landed_dates(spark, folder, "order_reviews") == [dt.date(2018, 10, 1), dt.date(2018, 10, 2)]
    assert landing.read_landed(spark, folder, "order_reviews", "all").count() == 10
    latest = landing.read_landed(spark, folder, "order_reviews")
    assert latest.count() == 5
    assert {r.load_date for r in latest.collect()} == {dt.date(2018, 10, 2)}
    assert landing.read_landed(spark, folder, "order_reviews", "2018-10-01").count() == 5


def test_landed_text_reads_back_unchanged(spark, folder):
    df = reviews(spark)
    landing.land_raw(df, folder, "order_reviews", "2018-10-01")
    back = landing.read_landed(spark, folder, "order_reviews")
    assert sorted((r.review_id, r.review_comment_message) for r in back.collect()) == sorted(
        (r.review_id, r.review_comment_message) for r in df.collect()
    )
    created = {r.review_id: r.review_creation_date for r in back.collect()}
    assert created["r2"] == dt.datetime(2018, 1, 3) and created["r3"] is None


def test_dated_read_prunes_partitions(spark, folder):
    landing.land_raw(reviews(spark), folder, "order_reviews", "2018-10-01")
    plan = landing.read_landed(spark, folder, "order_reviews", "2018-10-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan


@pytest.mark.parametrize("bad", ["2018-1-01", "2018-13-01", "2018/10/01", "20181001", "2018-02-30"])
def test_malformed_load_date_is_rejected_before_writing(spark, folder, bad):
    with pytest.raises(ValueError):
        landing.land_all(spark, "/nonexistent", folder, bad)
    assert os.listdir(folder) == []


def test_land_all_reports_failures_per_table(spark, folder, sf0001):
    out = os.path.join(folder, "raw")
    result = {r.table_name: r for r in landing.land_all(spark, sf0001, out, "2018-10-01", list(SOURCE_TABLES) + ["missing"]).collect()}
    assert result["missing"].status == "failed" and result["missing"].rows_written is None
    assert all(result[t].status == "uploaded" for t in SOURCE_TABLES)
    manifest = spark.read.json(os.path.join(out, "_manifests", "load_date=2018-10-01")).first()
    assert (manifest.total_files, manifest.successful_uploads, manifest.failed_uploads) == (10, 9, 1)


def test_csv_extract_round_trip(spark, folder):
    path = os.path.join(folder, "customers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up extract: quoted newline, doubled quote, a short row and a zip with a leading zero.
        fh.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n')
        fh.write('c1,u1,01001,"são\npaulo",SP\n')
        fh.write('c2,u2,02002,"a ""b"" c",rj\n')
        fh.write('c3,u3,03003\n')
    rows = {r.customer_id: r for r in csv.read_source(spark, path, "customers").collect()}
    assert rows["c1"].customer_city == "são\npaulo" and rows["c1"].customer_zip_code_prefix == "01001"
    assert rows["c2"].customer_city == 'a "b" c'
    assert rows["c3"].customer_city is None and rows["c3"].customer_state is None
    inferred = csv.read_inferred(spark, path)
    assert len(inferred.columns) == 5


def test_inventory_marks_missing_and_unreadable(spark, folder, sf0001):
    src = os.path.join(folder, "src")
    os.makedirs(src)
    spark.read.parquet(os.path.join(sf0001, "sellers.parquet")).write.parquet(os.path.join(src, "sellers.parquet"))
    with open(os.path.join(src, "products.parquet"), "w") as fh:
        fh.write("not parquet")
    inv = {r.table_name: r for r in inventory.source_inventory(spark, src, ["sellers", "products", "customers"]).collect()}
    assert inv["sellers"].status == "ok" and inv["sellers"].rows == 8 and inv["sellers"].columns == 4
    assert inv["sellers"].size_mb > 0
    assert (inv["products"].status, inv["products"].rows) == ("error", None)
    assert (inv["customers"].status, inv["customers"].size_mb) == ("missing", None)
    present = {r.table_name: r.present for r in inventory.missing_sources(spark, src, ["sellers", "customers"]).collect()}
    assert present == {"sellers": True, "customers": False}


def test_empty_table_is_ok_with_zero_rows(spark, folder):
    src = os.path.join(folder, "src")
    spark.createDataFrame([], "a bigint").write.parquet(os.path.join(src, "empty.parquet"))
    row = inventory.source_inventory(spark, src, ["empty"]).first()
    assert (row.status, row.rows) == ("ok", 0)


def test_typed_copy_counts_failures(spark, folder):
    from mercato.operators import typed
    df = frame(spark, "order_items", [
        {"order_id": "o1", "shipping_limit_date": "2018-01-01 10:00:00", "price": float("nan")},
        {"order_id": "o2", "shipping_limit_date": "NaT", "price": 1.0},
        {"order_id": "o3", "shipping_limit_date": None, "price": None},
    ])
    report = {r[1]: r for r in typed.write_typed(df, "order_items", os.path.join(folder, "items"))}
    assert report["shipping_limit_date"][2:] == (3, 1, 1)
    assert report["price"][2:] == (3, 1, 1)
    back = spark.read.parquet(os.path.join(folder, "items"))
    assert back.where(F.col("price").isNull()).count() == 2


def test_inventory_of_a_missing_folder(spark, folder):
    rows = inventory.source_inventory(spark, os.path.join(folder, "absent"), ["sellers"]).collect()
    assert [(r.table_name, r.status) for r in rows] == [("sellers", "missing")]

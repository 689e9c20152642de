"""Analyses on a few rows whose results are worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from mercato.operators import reports, staging
from mercato.plans import quality
from mercato.sources.schemas import SCHEMAS
from tests.fixtures import frame, worked_example

FACT = ("customer_unique_id string, customer_id string, order_id string, customer_region string, customer_state string, "
        "order_purchase_timestamp timestamp_ntz, days_to_delivery bigint, days_late bigint, delivered_on_time boolean, "
        "total_order_value double, payment_amount double")


def day(month, number, hour=0):
    return dt.datetime(2018, month, number, hour)


def fact(spark):
    return spark.createDataFrame([
        ("u1", "a1", "o1", "South", "PR", day(1, 31, 23), 4, -2, True, 10.1, 10.1), ("u1", "a1", "o1", "South", "PR", day(1, 31, 23), 4, -2, True, 10.1, 10.1),
        ("u1", "a2", "o2", "South", "SC", day(2, 1), 7, 3, False, 990.0, None), ("u2", "a3", "o3", "North", "AM", day(2, 5), None, None, False, None, 5.0),
        (None, "a4", "o4", None, None, None, None, None, False, 1.0, 2.0)], FACT)


def rows(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: tuple(r)[len(key):] for r in df.collect()}


def test_lifetime_value_per_person(spark):
    assert rows(reports.person_lifetime_value(fact(spark)), "customer_unique_id") == {
        "u1": (2, 2, 1000.1, day(1, 31, 23), day(2, 1), "High Value"), "u2": (1, 1, None, day(2, 5), day(2, 5), "Low Value")}


def test_delivery_and_sales(spark):
    assert rows(reports.delivery_by_region(fact(spark)), "customer_region") == {
        "South": (3, 3, 5.0, -1 / 3, 66.67), "North": (1, 0, None, None, 0.0), None: (1, 0, None, None, 0.0)}
    assert rows(reports.sales_by_region(fact(spark)), "customer_region", "customer_state") == {
        ("South", "PR"): (2, 20.2, 20.2), ("South", "SC"): (1, 990.0, None), ("North", "AM"): (1, None, 5.0), (None, None): (1, 1.0, 2.0)}
    assert rows(reports.sales_by_month(fact(spark)), "month_start") == {
        dt.date(2018, 1, 1): (2, 20.2, 4.0, 100.0), dt.date(2018, 2, 1): (2, 990.0, 7.0, 0.0), None: (1, 1.0, None, 0.0)}


def test_rfm_scores_follow_the_quintiles(spark):
    # Person i bought i times for i in all, last i days before the end of June.
    bought = [(f"u{i}", "a", f"o{i}-{n}", "South", "PR", day(6, 30 - i), 1, 0, True, 1.0, 1.0) for i in range(1, 11) for n in range(i)]
    got = {r.customer_unique_id: r for r in reports.rfm_segments(spark.createDataFrame(bought, FACT), dt.date(2018, 6, 30)).collect()}
    for i in range(1, 11):
        r = got[f"u{i}"]
        assert (r.recency_days, r.frequency, r.monetary) == (i, i, float(i))
        assert (r.r_score, r.f_score, r.m_score, r.segment) == (5 - (i - 1) // 2, 1 + (i - 1) // 2, 1 + (i - 1) // 2, "Regular")


def test_categories(spark):
    lines = spark.createDataFrame([("o1", "toys"), ("o1", "toys"), ("o1", "art"), ("o2", "art"), ("o2", "bed"), ("o2", None), ("o9", "art")],
                                  "order_id string, product_category_name string")
    orders = spark.createDataFrame([("o1", "SP"), ("o2", "SP"), ("o2", None)], "order_id string, customer_state string")
    names = spark.createDataFrame([("art", "Art"), ("toys", "Toys")], SCHEMAS["category_translation"])
    top = reports.top_categories_by_state(lines, orders, names, 2)
    assert rows(top, "customer_state", "rank") == {("SP", 1): ("art", "Art", 2), ("SP", 2): ("toys", "Toys", 2)}

    source = worked_example(spark)
    staged = [staging.stg_products(source["products"]), staging.stg_order_items(source["order_items"]), staging.stg_reviews(source["order_reviews"])]
    found = rows(reports.category_performance(*staged, names), "product_category_name")
    assert found == {"toys": ("Toys", 1, 2, 1, 200.0, 4.5), None: (None, 1, 1, 1, 280.0, None), "books": (None, 1, 0, 0, None, None)}


def test_segments_and_bands(spark):
    customers = spark.createDataFrame([("South", "Low Value", 1, 1.5, 50.0), ("South", "Low Value", None, None, None), ("North", "High Value", 2, 2000.0, 0.0)],
                                      "region string, customer_segment string, total_orders int, total_lifetime_value double, on_time_pct double")
    assert rows(reports.segment_summary(customers), "region", "customer_segment") == {
        ("South", "Low Value"): (2, 1, 1.5, 50.0), ("North", "High Value"): (1, 1, 2000.0, 0.0)}
    sellers = spark.createDataFrame([("Good", "Emerging", 3, 0.1), ("Good", "Emerging", 4, 0.2), ("Good", "Emerging", None, None)],
                                    "delivery_performance string, seller_tier string, total_items_sold int, total_revenue double")
    assert rows(reports.seller_delivery_bands(sellers), "delivery_performance", "seller_tier") == {("Good", "Emerging"): (3, 2, 0.3, 7)}


def test_keys_times_and_currency(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()
    lines = spark.createDataFrame([("o1", 1, "s", "p", 2.5), ("lost", 1, "s", "p", 1.0)],
                                  "order_id string, order_item_id bigint, seller_id string, product_id string, price double")
    orders = spark.createDataFrame([("o1", "c", day(12, 31, 22))], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    assert rows(reports.item_surrogate_keys(lines, orders), "order_id") == {
        "o1": (1, md5("c"), md5("s"), md5("p"), 20181231, 2.5), "lost": (1, None, md5("s"), md5("p"), None, 1.0)}
    shifted = reports.to_utc(orders, ["order_purchase_timestamp"]).first()
    assert shifted.order_purchase_timestamp_utc == dt.datetime(2019, 1, 1, 1)
    rates = spark.createDataFrame([(dt.date(2018, 1, 31), 0.5), (dt.date(2018, 2, 5), 0.25)], "date date, brl_usd double")
    assert rows(reports.convert_currency(fact(spark), rates).distinct(), "order_id") == {
        "o1": (dt.date(2018, 1, 31), 0.5, 5.05, 5.05), "o2": (dt.date(2018, 2, 1), None, None, None),
        "o3": (dt.date(2018, 2, 5), 0.25, 1.25, None), "o4": (None, None, None, None)}


def test_reviews_and_places(spark):
    reviews = staging.stg_reviews(frame(spark, "order_reviews", [
        {"review_id": f"r{i}", "order_id": order, "review_score": score, "review_creation_date": created, "review_answer_timestamp": answered}
        for i, (order, score, created, answered) in enumerate([
            ("o1", 5, "2018-03-02", "2018-03-03 12:00:00"), ("o1", 5, "2018-03-03", "2018-03-08 00:00:00"), ("o2", 1, "2018-03-02", None), ("o3", 5, "2018-01-01", None)])]))
    orders = staging.stg_orders(frame(spark, "order_headers", [
        {"order_id": "o1", "order_delivered_customer_date": "2018-01-01 23:00:00"}, {"order_id": "o2"}]))
    late = {r.review_id: (r.days_after_delivery, r.is_late) for r in reports.late_reviews(reviews, orders, 60).collect()}
    assert late == {"r0": (60, False), "r1": (61, True)}
    assert rows(reports.review_response_times(reviews), "sentiment") == {
        "Very Positive": (3, 2, 66.67, 3.0, 3.0, 5), "Very Negative": (1, 0, 0.0, None, None, None)}
    points = [("1", 1.0, 2.0), ("1", 3.0, 4.0), ("1", None, 9.0), ("01", float("nan"), 1.0)]
    geolocation = frame(spark, "geolocation", [
        {"geolocation_zip_code_prefix": z, "geolocation_lat": lat, "geolocation_lng": lng} for z, lat, lng in points])
    assert rows(reports.zip_centroids(geolocation), "geolocation_zip_code_prefix") == {"1": (3, 2, 2.0, 3.0), "01": (1, 0, None, None)}


def test_rejected_rows_count_once(spark):
    source, out = tempfile.mkdtemp(prefix="mercato-test-"), tempfile.mkdtemp(prefix="mercato-test-")
    tables = worked_example(spark) | {
        "order_items": frame(spark, "order_items", [{"order_id": None, "product_id": None}, {"order_id": "o", "seller_id": "s"}] * 2 + [{"order_id": "o", "product_id": "p"}]),
        "order_payments": frame(spark, "order_payments", [{"order_id": "o", "payment_value": v} for v in (None, float("nan"), 0.0, -1.0, 0.01)])}
    for name, table in tables.items():
        table.write.parquet(f"{source}/{name}.parquet")
    counts = rows(quality.staging_rejects(spark, source, out).where("rejected_rows > 0"), "model_name", "reason")
    assert counts == {("stg_order_items", "order_id null"): (2,), ("stg_order_items", "product_id null"): (2,),
                      ("stg_order_items", "seller_id null"): (1,), ("stg_payments", "payment_value not positive"): (4,)}


def test_a_damaged_file_does_not_end_the_profile(spark):
    source, out = tempfile.mkdtemp(prefix="mercato-test-"), tempfile.mkdtemp(prefix="mercato-test-")
    tables = worked_example(spark)
    for name in ("customers", "sellers"):
        tables[name].repartition(2).write.parquet(f"{source}/{name}.parquet")
    # Deliberately damaged: the data pages of one file are overwritten, its footer stays.
    part = max((os.path.join(f"{source}/sellers.parquet", f) for f in os.listdir(f"{source}/sellers.parquet") if f.endswith(".parquet")), key=os.path.getsize)
    with open(part, "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 60)
    checksum = os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    summary = quality.profile_sources(spark, source, out, tables=["customers", "sellers", "products"])
    assert [(r.table_name, r.rows) for r in summary.collect()] == [("customers", 3)]
    assert {r.table_name for r in spark.read.json(f"{out}/skipped").select(F.col("table_name")).collect()} == {"sellers", "products"}

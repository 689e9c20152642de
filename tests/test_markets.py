"""Cohorts and city markets on rows worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators import markets, staging
from tests.fixtures import frame

FACT = "customer_unique_id string, order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, total_order_value double"


def test_customer_retention(spark):
    day = dt.datetime
    fct = spark.createDataFrame([
        ("ann", "o1", "c1", day(2018, 1, 31), 10.0), ("ann", "o1", "c1", day(2018, 2, 2), 10.0), ("ann", "o2", "c2", day(2018, 2, 1), 5.5),
        ("bob", "o3", "c3", day(2018, 1, 1), None), ("bob", "o4", "c3", day(2019, 1, 1), 1.0), ("bob", "o5", "c3", day(2019, 1, 9), 2.0),
        ("eve", "o6", "c4", day(2018, 2, 1), None), (None, "o7", "c5", day(2018, 1, 1), 9.0), ("eve", "o8", "c4", None, 9.0)], FACT)
    got = {(r.cohort_month.month, r.months_later): tuple(r)[2:] for r in markets.customer_retention(fct).collect()}
    assert got == {(1, 0): (2, 2, 100.0, 2, 10.0), (1, 1): (2, 1, 50.0, 1, 5.5), (1, 12): (2, 1, 50.0, 2, 3.0), (2, 0): (1, 1, 100.0, 1, None)}


def test_plain_names(spark):
    names = {"São  Paulo ": "sao paulo", "SAO PAULO": "sao paulo", "São\tPaulo": "sao paulo", "Ñandú d'Oeste": "nandu d'oeste",
             "ṩİ": "si", "": "", "ß": "ß"}
    frame_ = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.plain for r in frame_.select("name", markets.plain_name(F.col("name")).alias("plain")).collect()} == names


def test_city_markets(spark):
    customers = frame(spark, "customers", [
        {"customer_id": "c1", "customer_city": "São Paulo", "customer_state": "sp"}, {"customer_id": "c2", "customer_city": "sao  paulo", "customer_state": "SP"},
        {"customer_id": "c3", "customer_city": "Rio", "customer_state": None}])
    sellers = frame(spark, "sellers", [{"seller_id": "s", "seller_city": "OLINDA", "seller_state": "PE"}])
    orders = staging.stg_orders(frame(spark, "order_headers", [
        {"order_id": o, "customer_id": c} for o, c in (("o1", "c1"), ("o1", "c2"), ("o2", "c3"), ("o1", "c3"), ("o9", "nobody"))]))
    items = staging.stg_order_items(frame(spark, "order_items", [
        {"order_id": "o1", "product_id": "p", "seller_id": "s", "price": 1.1, "freight_value": 0.1} for _ in range(3)]))
    geolocation = frame(spark, "geolocation", [
        {"geolocation_city": c, "geolocation_state": s, "geolocation_lat": lat, "geolocation_lng": lng}
        for c, s, lat, lng in (("SÃO PAULO", "SP", 1.0, 2.0), ("sao paulo", "sp", 3.0, 4.0), ("sao paulo", "sp", float("nan"), 4.0), ("else", "SP", 1.0, 1.0))])
    got = {r[:2]: r[2:] for r in map(tuple, markets.city_markets(customers, sellers, orders, items, geolocation).collect())}
    assert got == {("SP", "sao paulo"): (2, 0, 1, 3.6, 2.0, 3.0), (None, "rio"): (1, 0, 2, 3.6, None, None), ("PE", "olinda"): (0, 1, 0, None, None, None)}

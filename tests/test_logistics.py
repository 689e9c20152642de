"""Routes, causes of lateness and the backlog on rows worked out by hand.

All rows here are made up for the tests.
"""

import math

import pytest

from mercato.operators import enrich, logistics, staging
from tests.fixtures import frame


def orders(spark, rows):
    names = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date", "order_estimated_delivery_date")
    return staging.stg_orders(frame(spark, "order_headers", [dict(zip(names, row)) for row in rows]))


def test_shipping_routes(spark):
    headers = orders(spark, [
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-03 01:00:00", "2018-01-04"),
        ("o2", "c2", "shipped", "2018-01-01 10:00:00", None, None, None, "2018-01-04"),
        ("o3", "nobody", "shipped", "2018-01-01 10:00:00", None, None, None, "2018-01-04")])
    items = staging.stg_order_items(frame(spark, "order_items", [
        {"order_id": o, "product_id": "p", "seller_id": s, "price": 1.0, "freight_value": f}
        for o, s, f in (("o1", "s1", 4.0), ("o1", "s1", None), ("o2", "s1", 8.0), ("o3", "s9", 1.0), ("unknown", "s1", 1.0))]))
    sellers = staging.stg_sellers(frame(spark, "sellers", [{"seller_id": "s1", "seller_state": "sp", "seller_zip_code_prefix": "1"}]))
    customers = staging.stg_customers(frame(spark, "customers", [
        {"customer_id": "c1", "customer_state": "RJ", "customer_zip_code_prefix": "2"},
        {"customer_id": "c2", "customer_state": "RJ", "customer_zip_code_prefix": "3"}]))
    points = [("1", 0.0, 0.0), ("2", 0.0, 89.0), ("2", 0.0, 91.0), ("2", None, 5.0), ("3", None, None)]
    geolocation = frame(spark, "geolocation", [
        {"geolocation_zip_code_prefix": z, "geolocation_lat": lat, "geolocation_lng": lng} for z, lat, lng in points])
    got = {r[:2]: tuple(r)[2:] for r in map(tuple, logistics.shipping_routes(items, headers, sellers, customers, geolocation).select(
        "seller_state", "customer_state", "items", "located_items", "avg_distance_km", "avg_freight", "avg_delivery_days", "on_time_pct").collect())}
    assert set(got) == {("SP", "RJ"), (None, None)}
    # A quarter of the way round the globe.
    assert got["SP", "RJ"] == (3, 2, pytest.approx(6371 * math.pi / 2), 6.0, 2.0, pytest.approx(200 / 3))
    assert got[None, None] == (1, 0, None, 1.0, None, 0.0)


def test_late_delivery_causes(spark):
    late, due = "2018-01-20 12:00:00", "2018-01-10"
    headers = orders(spark, [
        ("slow seller", "c", "delivered", None, "2018-01-01 00:00:00", "2018-01-05 12:00:00", late, due),
        ("slow carrier", "c", "canceled", None, "2018-01-04 12:00:00", "2018-01-04 00:00:00", late, due),
        ("unknown", "c", "delivered", None, None, None, late, due),
        ("in time", "c", "delivered", None, None, "2018-01-09 00:00:00", "2018-01-09 06:00:00", due),
        ("open", "c", "shipped", None, None, "2018-01-09 00:00:00", None, due)])
    items = staging.stg_order_items(frame(spark, "order_items", [
        {"order_id": o, "product_id": "p", "seller_id": "s", "price": 1.0, "shipping_limit_date": "2018-01-05 00:00:00"}
        for o in ("slow seller", "slow carrier", "slow carrier", "unknown", "in time", "open")]))
    (row,) = logistics.late_delivery_causes(items, headers).collect()
    assert tuple(row)[:6] == ("s", 5, 4, 1, 2, 1)
    assert row.avg_handling_hours == pytest.approx((108 - 12 - 12) / 3)
    assert row.avg_transit_hours == pytest.approx((360 + 396 + 396 + 6) / 4)


def test_order_backlog(spark):
    headers = orders(spark, [
        ("a", "c1", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-04 10:00:00", "2018-01-02"),
        ("a", "c1", "shipped", "2018-01-02 10:00:00", None, None, None, "2018-01-01"),
        ("b", "c1", "shipped", "2018-01-05 10:00:00", None, None, None, "2018-01-01"),
        ("early", "c2", "delivered", "2018-01-03 10:00:00", None, None, "2018-01-01 10:00:00", "2018-01-09"),
        ("gone", "c2", "canceled", "2018-01-09 10:00:00", None, None, None, "2018-01-09"),
        ("undated", "c2", "shipped", "bad", None, None, None, "2018-01-09")])
    customers = staging.stg_customers(frame(spark, "customers", [{"customer_id": "c1", "customer_state": "SP"}]))
    payments = staging.stg_payments(frame(spark, "order_payments", []))
    enhanced = enrich.int_orders_enhanced(headers, customers, payments)
    got = {}
    for r in logistics.order_backlog(enhanced).collect():
        got.setdefault(r.customer_region, {})[r.day.day] = tuple(r)[2:]
    assert got == {
        "Southeast": {1: (1, 0, 1, 0), 2: (0, 0, 1, 0), 3: (0, 0, 1, 1), 4: (0, 1, 0, 0), 5: (1, 0, 1, 1)},
        "Unknown": {1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (1, 1, 0, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)},
    }
    assert logistics.order_backlog(enhanced.limit(0)).count() == 0


def test_hours_ignore_clock_changes(spark):
    # The clocks of the session's zone may change on this night; local times must not.
    times = spark.sql("select timestamp_ntz '2018-11-03 12:00:00' a, timestamp_ntz '2018-11-04 12:30:00' b")
    assert times.select(logistics.hours_between("a", "b"), logistics.hours_between("b", "a")).first() == (24.5, -24.5)

"""Reconciliation and seller statements on rows worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt

from mercato.operators import settlement, staging
from tests.fixtures import frame


def staged(spark, headers=(), lines=(), payments=()):
    return (
        staging.stg_orders(frame(spark, "order_headers", [{"order_id": o, "order_purchase_timestamp": t} for o, t in headers])),
        staging.stg_order_items(frame(spark, "order_items", [
            {"order_id": o, "product_id": "p", "seller_id": s, "price": price, "freight_value": freight} for o, s, price, freight in lines])),
        staging.stg_payments(frame(spark, "order_payments", [
            {"order_id": o, "payment_type": "boleto", "payment_value": value} for o, value in payments])),
    )


def test_reconciliation(spark):
    orders, items, payments = staged(
        spark, headers=[("even", None), ("even", None), ("short", None), ("bare", None), ("free", None)],
        lines=[("even", "s", 0.1, 0.2), ("even", "s", 0.1, 0.2), ("short", "s", 10.0, None), ("lost", "s", 5.0, 1.0), ("free", "s", None, 2.0)],
        payments=[("even", 0.3), ("even", 0.3), ("short", 9.99), ("lost", 7.0), ("ghost", 1.0), ("free", 3.0)])
    got = {r.order_id: tuple(r)[1:] for r in settlement.payment_reconciliation(orders, items, payments).collect()}
    assert got == {
        "even": (True, 0.6, 0.6, 0.0, "matched"), "short": (True, 10.0, 9.99, -0.01, "underpaid"),
        "lost": (False, 6.0, 7.0, 1.0, "overpaid"), "ghost": (False, None, 1.0, None, "incomplete"),
        "bare": (True, None, None, None, "incomplete"), "free": (True, None, 3.0, None, "incomplete"),
    }


def test_statements_use_the_last_known_rate(spark):
    orders, items, _ = staged(
        spark, headers=[("a", "2018-01-02 10:00:00"), ("a", "2018-02-09 10:00:00"), ("b", "2018-01-05 00:00:00"), ("c", "2017-12-31 23:59:59"),
                        ("d", "bad")],
        lines=[("a", "s", 10.0, 1.0), ("b", "s", 20.0, None), ("b", "s", 20.0, None), ("c", "s", 5.0, 5.0), ("d", "s", 1.0, 1.0), ("x", "s", 2.0, 2.0)])
    rates = spark.createDataFrame([("2018-01-01", 0.5), ("2018-01-02", 0.25), ("2018-01-04", None), ("2018-01-05", float("nan"))],
                                  "rate_date string, brl_usd double")
    got = {r.month_start: tuple(r)[2:] for r in settlement.seller_statements(items, orders, rates).collect()}
    assert got == {
        dt.date(2018, 1, 1): (3, 50.0, 1.0, 12.5, 0.25, 2, 0),
        dt.date(2017, 12, 1): (1, 5.0, 5.0, None, None, 0, 1),
        None: (2, 3.0, 3.0, None, None, 0, 2),
    }

"""The hand-derived example of the order fact and the three dimensions, in both letter-case modes."""

import pytest

from mercato.operators import enrich, marts, staging
from tests.fixtures import worked_example


def build(spark, literal_case):
    src = worked_example(spark)
    cust = staging.stg_customers(src["customers"], literal_case)
    sell = staging.stg_sellers(src["sellers"], literal_case)
    orders = staging.stg_orders(src["order_headers"], literal_case)
    items = staging.stg_order_items(src["order_items"])
    pays = staging.stg_payments(src["order_payments"])
    prods = staging.stg_products(src["products"])
    revs = staging.stg_reviews(src["order_reviews"])
    oe = enrich.int_orders_enhanced(orders, cust, pays)
    ie = enrich.int_order_items_enriched(items, prods, sell)
    return {
        "fct": {r.order_id: r for r in marts.fct_orders(oe, ie, revs).collect()},
        "cust": {r.customer_id: r for r in marts.dim_customers(cust, oe, ie, revs, literal_case=literal_case).collect()},
        "prod": {r.product_id: r for r in marts.dim_products(prods, ie, revs).collect()},
        "sell": {r.seller_id: r for r in marts.dim_sellers(sell, prods, oe, ie, revs).collect()},
    }


@pytest.fixture(scope="module")
def default(spark):
    return build(spark, False)


@pytest.fixture(scope="module")
def literal(spark):
    return build(spark, True)


def test_order_fact(default):
    f = default["fct"]
    o1, o2, o3 = f["o1"], f["o2"], f["o3"]
    assert (o1.days_to_delivery, o1.days_late, o1.delivered_on_time) == (7, -2, True)
    assert (o1.payment_amount, o1.payment_method_count, o1.max_installments) == (220.0, 2, 3)
    assert (o1.item_count, o1.total_freight, o1.total_order_value) == (2, 20.0, 220.0)
    assert (o1.review_count, o1.avg_rating, o1.rating_category) == (2, 4.5, "Excellent")
    assert (o2.days_to_delivery, o2.days_late, o2.delivered_on_time) == (9, 0, False)
    assert (o2.payment_amount, o2.payment_method_count, o2.max_installments) == (280.0, 1, None)
    assert (o2.item_count, o2.total_freight, o2.total_order_value) == (1, None, 280.0)
    assert (o2.review_count, o2.avg_rating, o2.rating_category) == (None, None, "No Rating")
    assert (o3.days_to_delivery, o3.days_late, o3.delivered_on_time) == (None, None, False)
    assert (o3.payment_amount, o3.item_count, o3.review_count, o3.avg_rating, o3.rating_category) == (None, None, 1, 1.0, "Poor")


def test_customer_dimension(default):
    c = default["cust"]
    c1, c2, c3 = c["c1"], c["c2"], c["c3"]
    assert (c1.region, c1.total_orders, c1.on_time_pct, c1.completed_orders, c1.canceled_orders) == ("Southeast", 2, 50.0, 2, 0)
    assert c1.total_lifetime_value == 500.0 and c1.avg_order_value == pytest.approx(500 / 3)
    assert (c1.avg_customer_rating, c1.total_reviews, c1.positive_reviews, c1.customer_segment) == (4.5, 2, 2, "Medium Value")
    assert (c2.region, c2.total_orders, c2.on_time_pct, c2.completed_orders, c2.canceled_orders) == ("Southeast", 1, 0.0, 0, 1)
    assert (c2.total_lifetime_value, c2.avg_order_value, c2.avg_customer_rating, c2.total_reviews, c2.positive_reviews) == (None, None, 1.0, 1, 0)
    assert c2.customer_segment == "Low Value"
    assert (c3.region, c3.total_orders, c3.on_time_pct, c3.total_reviews, c3.customer_segment) == ("North", None, None, None, "Low Value")


def test_product_dimension(default):
    p = default["prod"]
    p1, p2, p3 = p["p1"], p["p2"], p["p3"]
    assert (p1.product_volume_liters, p1.incomplete_info, p1.total_orders, p1.total_items_sold, p1.total_revenue) == (1.0, False, 1, 2, 200.0)
    assert (p1.total_reviews, p1.avg_rating, p1.positive_reviews, p1.sales_category, p1.rating_category) == (4, 4.5, 4, "Low Sales", "Excellent")
    assert (p2.product_volume_liters, p2.incomplete_info, p2.total_orders, p2.total_items_sold, p2.total_revenue) == (None, True, 1, 1, 280.0)
    assert (p2.total_reviews, p2.avg_rating, p2.positive_reviews, p2.rating_category) == (0, None, 0, "Not Rated")
    assert (p3.product_volume_liters, p3.incomplete_info, p3.total_orders, p3.total_reviews, p3.rating_category) == (1.0, False, None, None, "Not Rated")


def test_seller_dimension(default):
    s = default["sell"]
    s1, s2 = s["s1"], s["s2"]
    assert (s1.region, s1.product_count, s1.category_count, s1.avg_photos_per_product) == ("Southeast", 2, 1, 2.0)
    assert (s1.total_items_sold, s1.total_revenue, s1.total_items_reviewed, s1.on_time_pct) == (3, 480.0, 5, 80.0)
    assert (s1.avg_days_late, s1.avg_seller_rating, s1.seller_tier, s1.delivery_performance) == (-1.6, 4.5, "Emerging", "Fair")
    assert (s2.region, s2.product_count, s2.total_revenue, s2.on_time_pct) == ("Unknown", None, None, None)
    assert (s2.seller_tier, s2.delivery_performance) == ("Emerging", "Needs Improvement")


def test_literal_case_mode(literal):
    assert literal["fct"]["o1"].delivered_on_time is False
    c1, c2 = literal["cust"]["c1"], literal["cust"]["c2"]
    assert (c1.on_time_orders, c1.on_time_pct, c1.completed_orders, c1.canceled_orders) == (0, 0.0, 0, 0)
    assert (c2.completed_orders, c2.canceled_orders, c2.region) == (0, 0, "Unknown")
    assert literal["sell"]["s1"].delivery_performance == "Needs Improvement"

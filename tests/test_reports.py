"""Analyses checked against brute-force computations on small made-up tables."""

import math
import random

import pytest

from mercato.operators import reports
from tests.fixtures import frame


def test_imputation_with_a_hot_city_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    # Made-up points: one city holds half of all rows, some coordinates are missing or NaN.
    for i in range(3000):
        city = "hot" if i % 2 == 0 else f"c{i % 37}"
        lat = None if i % 11 == 0 else (float("nan") if i % 13 == 0 else rnd.uniform(-30, 0))
        lng = None if i % 7 == 0 else rnd.uniform(-70, -40)
        rows.append({"geolocation_zip_code_prefix": f"{i % 50:05d}", "geolocation_lat": lat, "geolocation_lng": lng,
                     "geolocation_city": city, "geolocation_state": "SP"})
    rows.append({"geolocation_zip_code_prefix": "99999", "geolocation_lat": None, "geolocation_lng": None,
                 "geolocation_city": "nowhere", "geolocation_state": "XX"})
    geo = frame(spark, "geolocation", rows)
    means = {}
    for r in rows:
        key = (r["geolocation_state"], r["geolocation_city"])
        lat = r["geolocation_lat"]
        lat = None if lat is not None and math.isnan(lat) else lat
        acc = means.setdefault(key, [[], []])
        if lat is not None:
            acc[0].append(lat)
        if r["geolocation_lng"] is not None:
            acc[1].append(r["geolocation_lng"])
    expected = []
    for r in rows:
        key = (r["geolocation_state"], r["geolocation_city"])
        lat = r["geolocation_lat"]
        lat = None if lat is not None and math.isnan(lat) else lat
        lng = r["geolocation_lng"]
        mlat = sum(means[key][0]) / len(means[key][0]) if means[key][0] else None
        mlng = sum(means[key][1]) / len(means[key][1]) if means[key][1] else None
        new_lat = lat if lat is not None else mlat
        new_lng = lng if lng is not None else mlng
        imputed = (lat is None and mlat is not None) or (lng is None and mlng is not None)
        expected.append((r["geolocation_zip_code_prefix"], new_lat, new_lng, r["geolocation_city"], imputed))
    got = [(r.geolocation_zip_code_prefix, r.geolocation_lat, r.geolocation_lng, r.geolocation_city, r.imputed)
           for r in reports.impute_coordinates(geo, salts=8).collect()]
    def key(t):
        return (t[0], t[3], t[1] if t[1] is not None else -999, t[2] if t[2] is not None else -999)

    assert len(got) == len(expected)
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert a[0] == b[0] and a[3] == b[3] and a[4] == b[4]
        for x, y in ((a[1], b[1]), (a[2], b[2])):
            assert (x is None and y is None) or x == pytest.approx(y)


def test_top_sellers_breaks_ties_by_rating_then_id(spark):
    dim = spark.createDataFrame(
        [("s3", 100.0, None, 1, "Emerging"), ("s2", 100.0, 4.0, 1, "Emerging"), ("s1", 100.0, 4.0, 1, "Emerging"),
         ("s4", 200.0, 1.0, 1, "Emerging"), ("s5", None, 5.0, None, "Emerging")],
        "seller_id string, total_revenue double, avg_seller_rating double, total_items_sold bigint, seller_tier string",
    )
    got = [(r["rank"], r.seller_id) for r in reports.top_sellers(dim, 3).collect()]
    assert got == [(1, "s4"), (2, "s1"), (3, "s2")]


def test_dim_date_covers_every_day(spark):
    orders = spark.createDataFrame(
        [("o1", "2018-02-26 23:59:00"), ("o2", "2018-03-04 00:01:00")], "order_id string, t string"
    ).selectExpr("order_id", "CAST(t AS TIMESTAMP_NTZ) AS order_purchase_timestamp")
    days = reports.dim_date(orders).orderBy("full_date").collect()
    assert [d.date_key for d in days] == [20180226, 20180227, 20180228, 20180301, 20180302, 20180303, 20180304]
    assert [d.day_of_week for d in days] == [1, 2, 3, 4, 5, 6, 7]
    assert [d.is_weekend for d in days] == [False] * 5 + [True, True]

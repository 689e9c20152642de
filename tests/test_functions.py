"""Column helpers: rounding, money sums, timestamp parsing, day differences and classifiers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.functions import classify, numeric, timeparse


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,expected", [(1.005, 1.0), (4.125, 4.13), (-2.675, -2.68), (-0.001, 0.0), (2.5, 2.5), (None, None)])
def test_round2_halves_away_from_zero_on_the_binary_value(spark, value, expected):
    got = one(spark, numeric.round2, value, "double")
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"


def test_money_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.7,), (None,), (float("nan"),)], "v double")
    assert df.agg(numeric.money_sum("v")).first()[0] == 1.0
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(numeric.money_sum("v")).first()[0] is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2018-01-02 03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)),
        ("2018-01-02T03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)),
        ("2018-08-21", dt.datetime(2018, 8, 21)),
        ("2018-01-02 03:04:05.250", dt.datetime(2018, 1, 2, 3, 4, 5, 250000)),
        ("", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2017 10:00", None),
        ("NaT", None),
        (" 2018-01-02", None),
        ("2018-02-30 00:00:00", None),
        (None, None),
    ],
)
def test_timestamp_parsing(spark, text, expected):
    assert one(spark, timeparse.parse_timestamp, text, "string") == expected


def test_parse_failure_flag(spark):
    df = spark.createDataFrame([("2018-01-01",), ("bad",), (None,)], "v string")
    assert [r[0] for r in df.select(timeparse.parse_failed("v")).collect()] == [False, True, False]


def test_whole_days_truncate_towards_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)), (dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 3, 1)),
         (dt.datetime(2018, 1, 3, 1), dt.datetime(2018, 1, 1, 23))],
        "c timestamp_ntz, a timestamp_ntz",
    )
    assert [r[0] for r in df.select(timeparse.whole_days("c", "a")).collect()] == [0, 1, -1]


def test_calendar_day_difference(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 2, 10, 9), dt.datetime(2018, 2, 10, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(timeparse.days_between("a", "b")).first()[0] == 0


@pytest.mark.parametrize("state,region", [("SP", "Southeast"), ("BA", "Northeast"), ("RS", "South"), ("DF", "Center-West"),
                                          ("AM", "North"), ("XX", "Unknown"), ("sp", "Unknown"), ("", "Unknown"), (None, "Unknown")])
def test_region_lookup_is_exact(spark, state, region):
    assert one(spark, classify.region, state, "string") == region


@pytest.mark.parametrize("n,label", [(0, "Long-term"), (1, "Immediate"), (2, "Short-term"), (3, "Short-term"), (4, "Medium-term"),
                                     (6, "Medium-term"), (7, "Long-term"), (-1, "Long-term"), (None, "Long-term")])
def test_payment_terms(spark, n, label):
    assert one(spark, classify.payment_term_category, n, "bigint") == label


@pytest.mark.parametrize("score,label", [(5, "Very Positive"), (4, "Positive"), (3, "Neutral"), (2, "Negative"), (1, "Very Negative"),
                                         (0, "Unknown"), (6, "Unknown")])
def test_sentiment(spark, score, label):
    assert one(spark, classify.sentiment, score, "bigint") == label


LADDERS = [
    (classify.order_rating_category, [(4.5, "Excellent"), (4.4999, "Very Good"), (4.0, "Very Good"), (3.0, "Good"), (2.0, "Fair"),
                                      (1.0, "Poor"), (0.99, "No Rating"), (None, "No Rating")]),
    (classify.product_rating_category, [(4.5, "Excellent"), (1.0, "Poor"), (None, "Not Rated")]),
    (classify.customer_segment, [(1000.0, "High Value"), (999.99, "Medium Value"), (500.0, "Medium Value"), (499.99, "Low Value"),
                                 (None, "Low Value")]),
    (classify.sales_category, [(100.0, "Best Seller"), (99.0, "Popular"), (50.0, "Popular"), (10.0, "Moderate Sales"), (9.0, "Low Sales"),
                               (None, "Low Sales")]),
    (classify.seller_tier, [(50000.0, "Top Tier"), (49999.99, "High Volume"), (20000.0, "High Volume"), (5000.0, "Medium Volume"),
                            (4999.99, "Emerging"), (None, "Emerging")]),
    (classify.delivery_performance, [(95.0, "Excellent"), (94.99, "Good"), (85.0, "Good"), (70.0, "Fair"), (69.99, "Needs Improvement"),
                                     (None, "Needs Improvement")]),
]


@pytest.mark.parametrize("fn,cases", LADDERS)
def test_threshold_ladders(spark, fn, cases):
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    assert [r[0] for r in df.select(fn("v")).collect()] == [label for _, label in cases]

"""Profiles over successive loads and histories of classes.

All rows here are made up for the tests.
"""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from mercato.operators import history, marts, staging
from tests.fixtures import frame

DAYS = [dt.date(2018, 1, day) for day in range(1, 6)]


def test_profiles_cover_all_loads_so_far(spark):
    root = tempfile.mkdtemp(prefix="mercato-test-") + "/figures"
    rng = random.Random(1)
    rows = [("2018-0%d" % rng.randint(1, 3), rng.choice(["", None, *"abcdefgh"]), rng.choice([None, float("nan"), *map(float, range(500))]))
            for _ in range(6000)] + [("2018-04", None, None)]
    table = spark.createDataFrame(rows, "month string, word string, number double")
    first, rest = table.where("month = '2018-02'"), table.where("month <> '2018-02'")
    history.store_load_figures(table.where("month = '2018-02'").limit(5), root, "t", F.col("month"))
    history.store_load_figures(first, root, "t", F.col("month"))
    history.store_load_figures(rest, root, "t", F.col("month"))
    history.store_load_figures(spark.createDataFrame([(1,)], "n int"), root, "other", F.lit("x"))
    got = {(r.column_name, r.load): r for r in history.load_history(spark, root).where("table_name = 't'").collect()}
    assert len(got) == 12
    for (column, load), r in got.items():
        seen = [row["month word number".split().index(column)] for row in rows if row[0] <= load]
        known = sorted(v for v in seen if v is not None and v == v)
        assert (r.row_count, r.missing) == (len(seen), len(seen) - len(known))
        assert r.approx_distinct == pytest.approx(len(set(known)), rel=0.1)
        for share, value in ((0.25, r.approx_p25), (0.5, r.approx_median), (0.75, r.approx_p75)):
            if column == "number":
                assert value in known and abs(known.index(value) - share * len(known)) < 0.01 * len(known) + known.count(value) + 1
            else:
                assert value is None


def test_columns_without_numbers_have_no_quartiles(spark):
    root = tempfile.mkdtemp(prefix="mercato-test-") + "/figures"
    history.store_load_figures(spark.createDataFrame([(None,), (float("nan"),)], "number double"), root, "t", F.lit("a"))
    row = history.load_history(spark, root).first()
    assert (row.row_count, row.missing, row.approx_distinct, row.approx_median) == (2, 2, 0, None)


def snapshots(spark, classes):
    """Snapshots from the classes of each key, one letter per load; '.' is a load without the key."""
    rows = [(key, letter if letter != "-" else None, day) for key, letters in classes.items()
            for letter, day in zip(letters, DAYS) if letter != "."]
    return spark.createDataFrame(rows, "key string, class string, load_date date")


CLASSES = {"steady": "aaaaa", "returns": "abbaa", "late": "..bbb", "gap": "aa.aa", "gone": "aab..", "null": "a--bb", "last": "aaaab"}
PERIODS = {
    ("steady", "a", 1, None), ("returns", "a", 1, 2), ("returns", "b", 2, 4), ("returns", "a", 4, None), ("late", "b", 3, None),
    ("gap", "a", 1, 3), ("gap", "a", 4, None), ("gone", "a", 1, 3), ("gone", "b", 3, 4), ("null", "a", 1, 2), ("null", None, 2, 4),
    ("null", "b", 4, None), ("last", "a", 1, 5), ("last", "b", 5, None),
}


def found(table):
    rows = table.collect()
    assert all(r.is_current == (r.valid_to is None) for r in rows) and len(rows) == len(set(rows))
    return {(r["key"], r["class"], r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows}


def test_periods_of_many_loads(spark):
    assert found(history.periods(snapshots(spark, CLASSES), "key", ["class"])) == PERIODS


def test_adding_loads_one_by_one_gives_the_same_history(spark, tmp_path):
    loads = snapshots(spark, CLASSES)
    table = history.periods(loads.where(F.col("load_date") == DAYS[0]), "key", ["class"])
    for day in DAYS[1:]:
        wrong = spark.createDataFrame([("steady", "z"), ("new", "z")], "key string, class string")
        for number, snapshot in enumerate((wrong, loads.where(F.col("load_date") == day), loads.where(F.col("load_date") == day))):
            # A wrong load is corrected by adding its date again, and once more changes nothing.
            history.add_load(table, snapshot, "key", ["class"], day).write.parquet(f"{tmp_path}/{day}-{number}")
            table = spark.read.parquet(f"{tmp_path}/{day}-{number}")
    assert found(table) == PERIODS
    with pytest.raises(ValueError):
        history.add_load(table, loads, "key", ["class"], DAYS[1])


def test_seller_classes_of_many_loads_equal_the_dimension_of_each(spark):
    rng = random.Random(2)
    times = [None, "unknown", *[f"{day} {hour}" for day in DAYS for hour in ("00:00:00", "17:30:00")]]
    headers = [{"order_id": rng.choice([None, *[f"o{n}" for n in range(60)]]), "order_purchase_timestamp": rng.choice(times),
                "order_status": rng.choice([*["delivered"] * 9, "shipped"]), "order_delivered_customer_date": f"2018-02-0{rng.randint(1, 9)}",
                "order_estimated_delivery_date": "2018-02-09"} for _ in range(90)]
    lines = [{"order_id": f"o{rng.randint(0, 70)}", "order_item_id": 1, "product_id": "p", "seller_id": rng.choice(["s1", "s2", "s3", "s4", None]),
              "price": rng.choice([None, 10.0, 900.0, 9000.0])} for _ in range(100)]
    reviews = [{"order_id": f"o{rng.randint(0, 60)}", "review_id": "r", "review_score": rng.randint(1, 5)} for _ in range(60)]
    sellers = staging.stg_sellers(frame(spark, "sellers", [{"seller_id": f"s{n}"} for n in (1, 2, 3, 4, 5, 5)]))
    orders, items = staging.stg_orders(frame(spark, "order_headers", headers)), staging.stg_order_items(frame(spark, "order_items", lines))
    reviews, products = staging.stg_reviews(frame(spark, "order_reviews", reviews)), staging.stg_products(frame(spark, "products", []))
    found = marts.seller_classes_by_load(sellers, orders, items, reviews, DAYS)
    got = found.collect()
    for day in DAYS:
        bought = F.col("order_purchase_timestamp")
        loaded = orders.where(bought.isNull() | (bought < F.lit(day).cast("timestamp_ntz")))
        whole = marts.dim_sellers(sellers, products, loaded, items.join(loaded, "order_id", "left_semi"), reviews)
        expected = whole.select("seller_id", "seller_tier", "delivery_performance").collect()
        assert sorted(map(str, expected)) == sorted(str(r).replace(f", load_date={day!r}", "") for r in got if r.load_date == day)
    assert len({(r.seller_tier, r.delivery_performance) for r in got}) > 3
    scans = found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")
    assert scans == 4  # each table once, however many loads there are

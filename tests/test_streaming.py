"""Extracts that arrive one by one land exactly once, beside whole loads.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from mercato.sources.landing import land_raw, landed_table, read_landed
from mercato.streaming import intake
from tests.fixtures import frame

SELLERS = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
ORDERS = "order_id,customer_id,order_status,order_purchase_timestamp\n"


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="mercato-stream-")
    os.makedirs(os.path.join(base, "in"))
    return [os.path.join(base, part) for part in ("in", "raw", "checkpoint")]


def arrive(folder, name, text):
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)


def test_each_file_is_landed_once_and_whole_loads_stay_readable(spark, folders):
    incoming, root, checkpoint = folders
    arrive(incoming, "a.csv", SELLERS + "s1,01001,sao paulo,SP\ns2,02002,rio,RJ\n")
    intake.intake_extracts(spark, incoming, "sellers", root, checkpoint).awaitTermination()
    assert read_landed(spark, root, "sellers", "all").count() == 2
    land_raw(frame(spark, "sellers", [{"seller_id": "s0"}]), root, "sellers", "2018-10-01")
    arrive(incoming, "b.csv", SELLERS + "s3,03003,manaus,AM\n")
    for _ in range(2):
        intake.intake_extracts(spark, incoming, "sellers", root, checkpoint).awaitTermination()
    rows = {r.seller_id: r for r in read_landed(spark, root, "sellers", "all").collect()}
    assert sorted(rows) == ["s0", "s1", "s2", "s3"] and rows["s1"].seller_zip_code_prefix == "01001"
    assert rows["s0"].load_date == dt.date(2018, 10, 1) and rows["s3"].load_date == dt.date.today()
    assert landed_table(spark, root, "sellers", dt.date.today().isoformat()).count() == 3
    assert read_landed(spark, root, "sellers", "2018-10-01").count() == 1


def test_a_batch_delivered_again_adds_nothing(spark, folders, monkeypatch):
    incoming, root, checkpoint = folders
    arrive(incoming, "a.csv", SELLERS + "s1,01001,sao paulo,SP\n")
    intake.intake_extracts(spark, incoming, "sellers", root, checkpoint).awaitTermination()
    # As after a failure between writing the batch and noting that it is done, with midnight in between.
    shutil.rmtree(os.path.join(checkpoint, "commits"))
    monkeypatch.setattr(intake.dt, "date", type("Tomorrow", (dt.date,), {"today": classmethod(lambda cls: dt.date(2999, 1, 1))}))
    intake.intake_extracts(spark, incoming, "sellers", root, checkpoint).awaitTermination()
    assert read_landed(spark, root, "sellers", "all").count() == 1


def test_order_counts_over_all_batches(spark, folders):
    incoming, root, checkpoint = folders
    arrive(incoming, "a.csv", ORDERS + "o1,c,shipped,2018-01-02 10:00:00\no2,c,Shipped,2018-01-02 11:00:00\n,c,shipped,2018-01-02 12:00:00\n")
    arrive(incoming, "b.csv", ORDERS + "o1,c,shipped,2018-01-02 10:00:00\no3,c,shipped,31/12/2017 10:00\n")
    first = intake.intake_orders(spark, incoming, root, checkpoint, files_per_batch=1).collect()
    arrive(incoming, "c.csv", ORDERS + "o1,c,delivered,2018-01-02 10:00:00\no4,c,shipped,2018-01-02 10:00:00\n")
    second = intake.intake_orders(spark, incoming, root, checkpoint).collect()
    day = dt.date(2018, 1, 2)
    assert {tuple(r) for r in first} == {(day, "SHIPPED", 4, 2), (None, "SHIPPED", 1, 1)}
    assert {tuple(r) for r in second} == {(day, "SHIPPED", 5, 3), (None, "SHIPPED", 1, 1), (day, "DELIVERED", 1, 1)}

"""Incremental refresh of the order fact, the daily load, tests of built tables and the quarantine."""

import os
import tempfile

import pytest

from mercato.operators.changes import compare
from mercato.plans import quality, versions, warehouse
from mercato.plans.context import Models
from mercato.plans.daily import daily_load, failed_tests
from mercato.plans.models import fct_orders_frame
from mercato.plans.refresh import refresh_order_fact
from mercato.sources.csv import read_extract, write_extract
from mercato.sources.landing import landed_table
from mercato.sources.schemas import SCHEMAS, SOURCE_TABLES
from mercato.sources.tables import read_table
from tests.fixtures import frame, worked_example


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="mercato-test-")


def without_audit(df):
    return df.drop("loaded_at", "updated_at")


def test_refresh_replaces_only_orders_that_changed(spark, folder):
    first = worked_example(spark)
    assert {r.change for r in refresh_order_fact(Models(spark, "", tables=first), folder).collect()} == {"added"}
    stamps = {r.order_id: r.updated_at for r in versions.current(spark, folder, "fct_orders").collect()}

    # o1 gets a payment, o2 vanishes, o4 is new; o3 has a changed title, which the fact does not show.
    second = dict(first)
    second["order_payments"] = first["order_payments"].union(frame(spark, "order_payments", [
        {"order_id": "o1", "payment_sequential": 3, "payment_type": "voucher", "payment_installments": 1, "payment_value": 1.0}]))
    second["order_headers"] = first["order_headers"].where("order_id <> 'o2'").union(frame(spark, "order_headers", [
        {"order_id": "o4", "customer_id": "c3", "order_status": "created"}] * 2))
    second["order_reviews"] = first["order_reviews"].where("order_id <> 'o3'").union(frame(spark, "order_reviews", [
        {"review_id": "r3", "order_id": "o3", "review_score": 1, "review_creation_date": "2018-03-02 00:00:00", "review_comment_title": "new"}]))
    models = Models(spark, "", tables=second)
    got = {r.order_id: tuple(r)[1:] for r in refresh_order_fact(models, folder).collect()}
    assert got == {"o1": ("changed", 1, 1), "o2": ("removed", 1, 0), "o3": ("unchanged", 1, 1), "o4": ("added", 0, 2)}

    stored, full = versions.current(spark, folder, "fct_orders"), fct_orders_frame(models)
    assert without_audit(stored).exceptAll(without_audit(full)).count() == without_audit(full).exceptAll(without_audit(stored)).count() == 0
    now = {r.order_id: r.updated_at for r in stored.collect()}
    assert now["o3"] == stamps["o3"] and now["o1"] > stamps["o1"]
    assert {r.change for r in refresh_order_fact(models, folder).collect()} == {"unchanged"}


def test_refresh_notices_a_moved_customer(spark, folder):
    tables = worked_example(spark)
    refresh_order_fact(Models(spark, "", tables=tables), folder)
    tables["customers"] = tables["customers"].replace({"x": "new town"}, subset="customer_city")
    got = {r.order_id: r.change for r in refresh_order_fact(Models(spark, "", tables=tables), folder).collect()}
    assert got == {"o1": "changed", "o2": "changed", "o3": "unchanged"}


def test_compare_sees_moved_nulls_and_repeats(spark):
    columns = "key string, a string, b string"
    before = spark.createDataFrame([("k", "x", None), ("same", "1", "2"), ("same", "1", None), ("twice", "a", "a"), (None, "a", "a")], columns)
    after = spark.createDataFrame([("k", None, "x"), ("same", "1", None), ("same", "1", "2"), ("twice", "a", "a"), ("twice", "a", "a")], columns)
    got = {r.key: tuple(r)[1:] for r in compare(before, after, "key").collect()}
    assert got == {"k": ("changed", 1, 1), "same": ("unchanged", 2, 2), "twice": ("changed", 1, 2)}


def test_readers_keep_the_state_they_started_with(spark, folder):
    assert versions.current(spark, folder, "t") is None
    versions.replace(spark, folder, {"t": spark.range(3)})
    old = versions.current(spark, folder, "t")
    versions.replace(spark, folder, {"t": old.union(spark.range(4))})
    assert (old.count(), versions.current(spark, folder, "t").count()) == (3, 7)


def test_warehouse_rules_on_the_worked_example(spark, folder):
    sources = worked_example(spark)
    sources["order_payments"] = sources["order_payments"].union(frame(spark, "order_payments", [
        {"order_id": "ghost", "payment_type": "Cash", "payment_value": 1.0}] * 3))
    sources["order_headers"] = sources["order_headers"].union(frame(spark, "order_headers", [{"order_id": "o1", "customer_id": "c9", "order_status": "lost"}]))
    warehouse.build_warehouse(spark, sources.__getitem__, folder)
    results = warehouse.warehouse_tests(spark, folder).collect()
    assert len(results) == 16 and all(r.passed == (r.failures == 0) for r in results)
    assert {(r.table_name, r.column_name, r.check_name): r.failures for r in results if not r.passed} == {
        ("fct_orders", "order_id", "unique"): 1, ("fct_orders", "customer_id", "relationships"): 1,
        ("fct_orders", "order_status", "accepted_values"): 1, ("stg_payments", "payment_type", "accepted_values"): 1,
        ("stg_payments", "order_id", "relationships"): 3}
    assert [r.check_name for r in warehouse.warehouse_tests(spark, folder, fail_fast=True).collect()] == ["not_null", "unique"]


def write_day(spark, folder, tables):
    for name in SOURCE_TABLES:
        write_extract(tables.get(name, spark.createDataFrame([], SCHEMAS[name])), f"{folder}/{name}.csv")


def test_daily_load(spark, folder):
    extracts, raw, out = (f"{folder}/{part}" for part in ("extracts", "raw", "warehouse"))
    tables = worked_example(spark)
    write_day(spark, extracts, tables)
    daily_load(spark, extracts, raw, out, "2018-10-01")
    # The next day's extracts have one order less; the day before must not shine through.
    write_day(spark, extracts, tables | {"order_headers": tables["order_headers"].where("order_id <> 'o1'")})
    report = daily_load(spark, extracts, raw, out, "2018-10-02")
    steps = {(r.step, r.subject): tuple(r)[2:] for r in report.collect()}
    assert len(steps) == 9 + 42 + 13 + 16
    assert steps["land", "order_headers"] == steps["build", "fct_orders"] == (2, None, True)
    assert steps["warehouse_test", "stg_payments.order_id.relationships"] == (None, 2, False)
    assert steps["source_test", "order_items.freight_value.not_null"] == (None, 1, False)
    assert failed_tests(report).count() == sum(not s[2] for s in steps.values())
    assert landed_table(spark, raw, "order_headers", "2018-10-01").count() == 3
    again = {(r.step, r.subject): tuple(r)[2:] for r in daily_load(spark, extracts, raw, out, "2018-10-02").collect()}
    assert again == steps


def test_daily_load_stops_when_an_extract_is_missing(spark, folder):
    with pytest.raises(RuntimeError, match="sellers"):
        daily_load(spark, f"{folder}/none", f"{folder}/raw", f"{folder}/warehouse", "2018-10-01")
    assert not os.path.exists(f"{folder}/warehouse")


def test_extracts_keep_null_and_empty_text_apart(spark, folder):
    rows = frame(spark, "order_reviews", [{"review_id": "r1", "review_comment_title": "", "review_comment_message": ' "a",\r\nb\\ '}, {"review_id": ""}])
    write_extract(rows, f"{folder}/order_reviews.csv")
    back = read_extract(spark, folder, "order_reviews")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_quarantine_accounts_for_every_source_row(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    kept = quality.quarantine_contents_job(spark, source)
    counts = {(r.model_name, r.reason): r["count"] for r in kept.groupBy("model_name", "reason").count().collect()}
    assert counts == {(r.model_name, r.reason): r.rejected_rows for r in quality.staging_rejects_job(spark, source).collect() if r.rejected_rows}
    lost = kept.where("model_name = 'stg_order_items'").select(*SCHEMAS["order_items"].names)
    staged = Models(spark, source).stg_order_items.count()
    assert lost.count() + staged == read_table(spark, source, "order_items").count()
    assert lost.exceptAll(read_table(spark, source, "order_items")).count() == 0


def test_extracts_are_compressed_and_keep_their_rows(spark, tmp_path):
    rows = spark.range(2000).selectExpr("CAST(id AS STRING) AS review_id", "'two\\nlines, \"quoted\"' AS review_comment_message")
    rows = spark.createDataFrame([], SCHEMAS["order_reviews"]).unionByName(rows, allowMissingColumns=True).coalesce(1)
    write_extract(rows, f"{tmp_path}/order_reviews.csv")
    assert sum(file.stat().st_size for file in (tmp_path / "order_reviews.csv").glob("part-*")) < 20_000
    assert sorted(read_extract(spark, str(tmp_path), "order_reviews").collect(), key=str) == sorted(rows.collect(), key=str)

"""The warehouse build, partial rebuilds and the shape of the mart plans."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mercato.plans import warehouse
from mercato.plans.context import Models, write_table
from mercato.plans.models import dim_customers_frame, dim_products_frame, dim_sellers_frame, fct_orders_frame


@pytest.fixture(scope="module")
def built(spark, sf0001):
    out = tempfile.mkdtemp(prefix="mercato-wh-")
    counts = {r.model_name: r.rows for r in warehouse.build_warehouse(spark, sf0001, out).collect()}
    return out, counts


def test_all_thirteen_models_are_stored(spark, built):
    out, counts = built
    assert list(counts) == list(warehouse.MODEL_ORDER)
    for name, rows in counts.items():
        assert spark.read.parquet(os.path.join(out, name)).count() == rows


def test_marts_keep_one_row_per_base_row(built):
    _, counts = built
    assert counts["fct_orders"] == counts["int_orders_enhanced"] == counts["stg_orders"]
    assert counts["dim_customers"] == counts["stg_customers"]
    assert counts["dim_products"] == counts["stg_products"]
    assert counts["dim_sellers"] == counts["stg_sellers"]


def _mtimes(out, name):
    folder = os.path.join(out, name)
    return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}


def test_selected_rebuild_leaves_other_tables(spark, built, sf0001):
    out, counts = built
    before = _mtimes(out, "dim_sellers")
    rebuilt = {r.model_name: r.rows for r in warehouse.build_selected(spark, sf0001, out, ["fct_orders", "stg_orders"]).collect()}
    assert rebuilt == {"stg_orders": counts["stg_orders"], "fct_orders": counts["fct_orders"]}
    assert _mtimes(out, "dim_sellers") == before


def test_unknown_model_fails_before_writing(spark, built, sf0001):
    out, _ = built
    before = _mtimes(out, "stg_orders")
    with pytest.raises(ValueError):
        warehouse.build_selected(spark, sf0001, out, ["stg_orders", "no_such_model"])
    assert _mtimes(out, "stg_orders") == before


@pytest.mark.parametrize("frame", [fct_orders_frame, dim_customers_frame, dim_products_frame, dim_sellers_frame])
def test_mart_plans_stay_in_the_jvm(spark, sf0001, frame):
    df = frame(Models(spark, sf0001))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = dim_products_frame(Models(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    item_scan = [line for line in plan.splitlines() if "order_items" in line and "ReadSchema" in line]
    assert item_scan and all("shipping_limit_date" not in line for line in item_scan)


def test_rerun_gives_the_same_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="mercato-wh-")
    names = ["stg_orders", "int_orders_enhanced", "fct_orders", "dim_sellers"]
    warehouse.build_warehouse(spark, sf0001, out)

    def contents(name):
        df = spark.read.parquet(os.path.join(out, name))
        cols = [c for c in df.columns if c not in ("loaded_at", "updated_at")]
        return sorted(tuple(r) for r in df.select(cols).fillna("~").fillna(-1).collect())

    first = {n: contents(n) for n in names}
    warehouse.build_warehouse(spark, sf0001, out)
    assert {n: contents(n) for n in names} == first


@pytest.mark.parametrize(("frame", "shuffles"), [(dim_products_frame, 4), (dim_sellers_frame, 9)])
def test_lines_are_shuffled_once_for_their_orders(spark, sf0001, frame, shuffles):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables that are too large to broadcast
    try:
        plan = frame(Models(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("Exchange hashpartitioning(") == shuffles


def test_stored_ids_take_little_more_than_half_their_text(spark, tmp_path):
    write_table(spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id")).coalesce(1), f"{tmp_path}/ids")
    assert sum(file.stat().st_size for file in (tmp_path / "ids").glob("*.parquet")) < 0.65 * 32 * 20_000

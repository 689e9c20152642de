"""Edge cases of landing, time text, inventory and marts, worked out by hand."""

from mercato.functions.timeparse import parse_timestamp, whole_days
from mercato.operators import reports
from mercato.plans import reports as jobs
from mercato.sources.inventory import missing_sources, source_inventory
from mercato.sources.landing import land_all, land_raw, read_landed
from mercato.sources.schemas import SCHEMAS


def sellers(spark, n):
    return spark.createDataFrame([(f"s{i}", "01000", "sao paulo", "SP") for i in range(n)], SCHEMAS["sellers"])


def test_empty_reload_replaces_the_old_rows(spark, tmp_path):
    root = str(tmp_path)
    assert land_raw(sellers(spark, 2), root, "sellers", "2024-01-01") == 2
    assert land_raw(sellers(spark, 3), root, "sellers", "2024-01-02") == 3
    assert land_raw(sellers(spark, 0), root, "sellers", "2024-01-01") == 0
    assert read_landed(spark, root, "sellers", "2024-01-01").count() == 0
    assert read_landed(spark, root, "sellers", "all").count() == 3


def test_empty_table_lands_beside_a_full_one(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["customers"]).write.parquet(f"{tmp_path}/in/customers.parquet")
    sellers(spark, 2).write.parquet(f"{tmp_path}/in/sellers.parquet")
    done = land_all(spark, f"{tmp_path}/in", f"{tmp_path}/raw", "2024-01-01", ["customers", "sellers", "products"])
    assert {r.table_name: (r.status, r.rows_written) for r in done.collect()} == {
        "customers": ("uploaded", 0), "sellers": ("uploaded", 2), "products": ("failed", None)}
    manifest = spark.read.json(f"{tmp_path}/raw/_manifests/load_date=2024-01-01").first()
    assert (manifest.successful_uploads, manifest.failed_uploads) == (2, 1)


def test_time_text_is_not_trimmed_and_days_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = spark.createDataFrame([("2018-01-01\n", "2017-10-15 00:00:00", "2017-10-17 00:30:00")], "a string, b string, c string")
        got = rows.select(parse_timestamp("a"), whole_days(parse_timestamp("b"), parse_timestamp("c")),
                          whole_days(parse_timestamp("c"), parse_timestamp("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (None, 2, -2)


def test_empty_file_is_present_but_unreadable(spark, tmp_path):
    open(tmp_path / "products.parquet", "w").close()
    sellers(spark, 2).write.parquet(f"{tmp_path}/sellers.parquet")
    names = ["products", "sellers", "customers"]
    found = {r.table_name: r.status for r in source_inventory(spark, str(tmp_path), names).collect()}
    assert found == {"products": "error", "sellers": "ok", "customers": "missing"}
    assert {r.table_name for r in missing_sources(spark, str(tmp_path), names).where("not present").collect()} == {"customers"}


def test_payment_of_an_order_without_status_succeeds(spark):
    payments = spark.createDataFrame([("a", "boleto", 1.0), ("b", "boleto", 2.0), ("c", "boleto", 3.0), ("d", "boleto", 4.0)],
                                     "order_id string, payment_type string, payment_value double")
    orders = spark.createDataFrame([("a", None), ("b", "CANCELED"), ("b", None), ("c", "DELIVERED")],
                                   "order_id string, order_status string")
    got = reports.payment_performance(payments, orders).first()
    assert (got.payments, got.orders, got.total_value, got.success_rate) == (4, 4, 10.0, 50.0)


def test_delivery_report_reads_only_orders_and_customers(spark, sf0001):
    plan = jobs.delivery_by_region_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "order_headers" in plan and "customers" in plan
    assert not any(f"{t}.parquet" in plan for t in ("order_items", "order_reviews", "order_payments"))

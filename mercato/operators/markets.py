"""Who comes back and where they live: purchase cohorts and city markets."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import cents, cents_to_money, nan_to_null, safe_ratio
from mercato.operators.reports import person_orders


def customer_retention(fct: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: persons who bought again, their orders and spending.

    Orders are first summed per person and month, so a person with very many orders is
    a few rows by the time their first month is looked up.
    """
    month = F.to_date(F.trunc("first_purchase", "month"))
    monthly = person_orders(fct).where("first_purchase is not null").groupBy("customer_unique_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents("order_value")).alias("cents"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    monthly = monthly.withColumn("cohort_month", first)
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = monthly.groupBy("cohort_month", later.cast("long").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_persons"), F.sum("orders").alias("orders"), cents_to_money(F.sum("cents")).alias("revenue"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_persons",
        (F.lit(100.0) * safe_ratio("active_persons", "cohort_size")).alias("retention_pct"), "orders", "revenue")


@cache
def _accented() -> tuple[str, str]:
    """Every letter that is a plain letter with marks, and the plain letters, in the same order."""
    pairs = []
    for code in range(128, 0x10000):
        plain = "".join(c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c))
        if len(plain) == 1 and plain != chr(code):
            pairs.append((chr(code), plain))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_name(name: Column | str) -> Column:
    """A name without accents, in lower case, trimmed and with single blanks inside."""
    plain = F.regexp_replace(F.translate(name, *_accented()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(plain), r"(?U)\s+", " "))


def city_markets(customers: DataFrame, sellers: DataFrame, orders: DataFrame, items: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per state and city of a customer or seller: customers, sellers, orders, revenue and mean position.

    All spellings of a city's name count together.  The figures of every source are summed
    per city first; the small results are stacked and summed again.
    """
    def place(table: str) -> list[Column]:
        return [F.upper(f"{table}_state").alias("state"), plain_name(f"{table}_city").alias("city")]

    cost = items.groupBy("order_id").agg(F.sum(cents("total_item_cost")).alias("cents"))
    homes = customers.select("customer_id", *place("customer"))
    bought = orders.select("order_id", "customer_id").join(homes, "customer_id").select("state", "city", "order_id").distinct()
    sales = bought.join(cost, "order_id", "left").groupBy("state", "city").agg(F.count(F.lit(1)).alias("orders"), F.sum("cents").alias("cents"))
    lat, lng = nan_to_null("geolocation_lat"), nan_to_null("geolocation_lng")
    spots = geolocation.where(lat.isNotNull() & lng.isNotNull()).groupBy(*place("geolocation")).agg(
        F.avg(lat).alias("mean_lat"), F.avg(lng).alias("mean_lng"))
    parts = [
        homes.groupBy("state", "city").agg(F.count(F.lit(1)).alias("customers")),
        sellers.groupBy(*place("seller")).agg(F.count(F.lit(1)).alias("sellers")), sales, spots,
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    # Each source has one row per city, so the largest value is the only one.
    found = stacked.groupBy("state", "city").agg(*[F.max(c).alias(c) for c in stacked.columns if c not in ("state", "city")])
    return found.where("customers is not null or sellers is not null").select(
        "state", "city", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("customers", "sellers", "orders")],
        cents_to_money("cents").alias("revenue"), "mean_lat", "mean_lng")

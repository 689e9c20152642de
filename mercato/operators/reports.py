"""Analyses on top of the warehouse: customer value, delivery, sales, rankings and geography.

All are grouped aggregates, joins and small ranked windows over the marts and
staged tables.  Rankings partition by the ranked group (a state, not the whole
table) or use ``orderBy().limit(k)``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.classify import customer_segment
from mercato.functions.numeric import cents, count_if, money_sum, nan_to_null, pct, round2
from mercato.functions.timeparse import date_key, days_between
from mercato.operators.quantiles import exact_percentiles
from mercato.operators.summaries import review_stats
from mercato.workspace import shared_dir


def person_orders(fct: DataFrame) -> DataFrame:
    """One row per (customer_unique_id, order_id) of the fact: order value and purchase span.

    Repeated rows of an order collapse into one, so an order counts once per person.
    """
    return (
        fct.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.max("total_order_value").alias("order_value"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def person_lifetime_value(fct: DataFrame) -> DataFrame:
    """Per person: accounts, distinct orders, exact lifetime value, first and last purchase, segment.

    One pass over the fact with two grouping sets, (person, order) and
    (person, account), collapses repeated order rows and counts accounts; a
    second aggregate per person combines them.
    """
    uid = "customer_unique_id"
    sets = (
        fct.where(F.col(uid).isNotNull())
        .groupingSets([[uid, "order_id"], [uid, "customer_id"]], uid, "order_id", "customer_id")
        .agg(
            F.max("total_order_value").alias("order_value"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.grouping_id().alias("_set"),
        )
    )
    per_order = F.col("_set") == 1
    per_account = (F.col("_set") == 2) & F.col("customer_id").isNotNull()
    persons = sets.groupBy(uid).agg(
        count_if(per_account).alias("accounts"),
        count_if(per_order).alias("orders"),
        (F.sum(F.when(per_order, cents("order_value"))).cast("double") / 100.0).alias("lifetime_value"),
        F.min(F.when(per_order, F.col("first_purchase"))).alias("first_purchase"),
        F.max(F.when(per_order, F.col("last_purchase"))).alias("last_purchase"),
    )
    return persons.select(
        uid,
        "accounts",
        "orders",
        "lifetime_value",
        "first_purchase",
        "last_purchase",
        customer_segment("lifetime_value").alias("segment"),
    )


def _score(value: Column, cuts: list, reverse: bool = False) -> Column:
    labels = [5, 4, 3, 2, 1] if reverse else [1, 2, 3, 4, 5]
    expr = None
    for cut, label in zip(cuts, labels[:4]):
        cond = value <= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[4])).cast("int")


def rfm_segments(fct: DataFrame, as_of: dt.date = dt.date(2018, 10, 18)) -> DataFrame:
    """Recency, frequency and spend per person, each scored 1-5 by quintile cut points; VIP when all >= 4.

    Cut points p20..p80 are exact percentiles over all persons (linear
    interpolation), computed without gathering the persons into one task; the
    twelve cut values are then applied as literals.  The per-person table is
    checkpointed once, so the fact is not computed again for the scoring.
    """
    shared_dir(fct.sparkSession)
    persons = (
        person_orders(fct)
        .groupBy("customer_unique_id")
        .agg(
            F.datediff(F.lit(as_of), F.to_date(F.max("last_purchase"))).cast("long").alias("recency_days"),
            F.count(F.lit(1)).cast("long").alias("frequency"),
            (F.sum(F.coalesce(cents("order_value"), F.lit(0))).cast("double") / 100.0).alias("monetary"),
        )
        .checkpoint(eager=True)
    )
    measures = ("recency_days", "frequency", "monetary")
    long = persons.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    cut_rows = exact_percentiles(long, ["measure"], "value", probs).collect()
    cuts = {m: [None] * 4 for m in measures}
    for r in cut_rows:
        cuts[r["measure"]][probs.index(round(r["p"], 1))] = r["value"]
    r_score = _score(F.col("recency_days"), cuts["recency_days"], reverse=True)
    f_score = _score(F.col("frequency"), cuts["frequency"])
    m_score = _score(F.col("monetary"), cuts["monetary"])
    scored = persons.select("*", r_score.alias("r_score"), f_score.alias("f_score"), m_score.alias("m_score"))
    vip = (F.col("r_score") >= 4) & (F.col("f_score") >= 4) & (F.col("m_score") >= 4)
    return scored.withColumn("segment", F.when(vip, F.lit("VIP")).otherwise(F.lit("Regular")))


def delivery_by_region(fct: DataFrame) -> DataFrame:
    """Per customer region: orders, delivered orders, mean delivery days and lateness, on-time share."""
    return fct.groupBy("customer_region").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count("days_to_delivery").cast("long").alias("delivered_orders"),
        F.avg("days_to_delivery").alias("avg_delivery_days"),
        F.avg("days_late").alias("avg_days_late"),
        pct(count_if(F.col("delivered_on_time")), F.count(F.lit(1))).alias("on_time_pct"),
    )


def sales_by_region(fct: DataFrame) -> DataFrame:
    """Per (customer region, state): orders, exact order value and payments."""
    return fct.groupBy("customer_region", "customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        money_sum("total_order_value").alias("revenue"),
        money_sum("payment_amount").alias("payments"),
    )


def sales_by_month(fct: DataFrame) -> DataFrame:
    """Per purchase month: orders, exact order value, mean delivery days and on-time share."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month_start")
    return fct.groupBy(month).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        money_sum("total_order_value").alias("revenue"),
        F.avg("days_to_delivery").alias("avg_delivery_days"),
        pct(count_if(F.col("delivered_on_time")), F.count(F.lit(1))).alias("on_time_pct"),
    )


def top_sellers(sellers_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue; ties by rating (NULL last), then seller id."""
    order = [F.col("total_revenue").desc(), F.col("avg_seller_rating").desc_nulls_last(), F.col("seller_id").asc()]
    top = sellers_dim.where(F.col("total_revenue").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "seller_id",
        "total_revenue",
        "avg_seller_rating",
        "total_items_sold",
        "seller_tier",
    )


def payment_performance(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type: payments, orders, exact value and success rate.

    A payment succeeds when its order exists and none of the order's rows is
    CANCELED or UNAVAILABLE.
    """
    failed = F.col("order_status").isin("CANCELED", "UNAVAILABLE")
    order_state = orders.groupBy("order_id").agg(F.coalesce(F.max(failed), F.lit(False)).alias("_failed"))
    rows = payments.join(order_state, "order_id", "left")
    success = F.coalesce(~F.col("_failed"), F.lit(False))
    return rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        money_sum("payment_value").alias("total_value"),
        pct(count_if(success), F.count(F.lit(1))).alias("success_rate"),
    )


def top_categories_by_state(lines: DataFrame, orders: DataFrame, translation: DataFrame, k: int = 3) -> DataFrame:
    """The k categories with most items sold in each customer state, with English names.

    ``lines`` has order_id and product_category_name per line; ``orders`` has
    order_id and customer_state per order row (a line counts once per matching
    order row).  Ranking is within each state over its aggregated categories.
    """
    sold = (
        lines.select("order_id", "product_category_name")
        .join(orders.select("order_id", "customer_state"), "order_id")
        .where(F.col("customer_state").isNotNull() & F.col("product_category_name").isNotNull())
        .groupBy("customer_state", "product_category_name")
        .agg(F.count(F.lit(1)).cast("long").alias("items_sold"))
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("items_sold").desc(), F.col("product_category_name").asc())
    ranked = sold.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category_english")
    )
    return ranked.join(names, "product_category_name", "left").select(
        "customer_state", "rank", "product_category_name", "category_english", "items_sold"
    )


def category_performance(products: DataFrame, items: DataFrame, reviews: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product category (NULL category one row): products, items, orders, exact revenue, mean rating."""
    cat = F.col("product_category_name")
    prods = products.select("product_id", "product_category_name")
    counts = prods.groupBy(cat).agg(F.count(F.lit(1)).cast("long").alias("products"))
    lines = items.select("order_id", "product_id", "price").join(prods, "product_id")
    rated = lines.join(review_stats(reviews), "order_id", "left")
    sales = rated.groupBy(cat).agg(
        F.count(F.lit(1)).cast("long").alias("items_sold"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        money_sum("price").alias("revenue"),
        round2(F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n").cast("double"))).alias("avg_rating"),
    )
    names = translation.select(cat.alias("_cat"), F.col("product_category_name_english").alias("category_english"))
    out = counts.join(sales, counts["product_category_name"].eqNullSafe(sales["product_category_name"]), "left").join(
        names, counts["product_category_name"] == names["_cat"], "left"
    )
    return out.select(
        counts["product_category_name"],
        "category_english",
        "products",
        F.coalesce("items_sold", F.lit(0)).cast("long").alias("items_sold"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "revenue",
        "avg_rating",
    )


def segment_summary(customers_dim: DataFrame) -> DataFrame:
    """Per (region, value segment): customers, active customers, exact lifetime value, mean on-time share."""
    return customers_dim.groupBy("region", "customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count("total_orders").cast("long").alias("active_customers"),
        money_sum("total_lifetime_value").alias("lifetime_value"),
        F.avg("on_time_pct").alias("avg_on_time_pct"),
    )


def seller_delivery_bands(sellers_dim: DataFrame) -> DataFrame:
    """Per (delivery class, volume tier): sellers, selling sellers, exact revenue, items sold."""
    return sellers_dim.groupBy("delivery_performance", "seller_tier").agg(
        F.count(F.lit(1)).cast("long").alias("sellers"),
        F.count("total_items_sold").cast("long").alias("selling_sellers"),
        money_sum("total_revenue").alias("revenue"),
        F.sum("total_items_sold").cast("long").alias("items_sold"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last purchase date, with calendar attributes."""
    day = F.to_date("order_purchase_timestamp")
    bounds = orders.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    dow = (F.weekday("full_date") + 1).cast("int")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.month("full_date").cast("int").alias("month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def item_surrogate_keys(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Star-schema keys per order line: MD5 of customer, seller and product ids and a purchase date key."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    return lines.select("order_id", "order_item_id", "seller_id", "product_id", "price").join(o, "order_id", "left").select(
        "order_id",
        "order_item_id",
        F.md5("customer_id").alias("customer_key"),
        F.md5("seller_id").alias("seller_key"),
        F.md5("product_id").alias("product_key"),
        date_key("order_purchase_timestamp").alias("date_key"),
        "price",
    )


def to_utc(df: DataFrame, columns, zone: str = "-03:00", suffix: str = "_utc") -> DataFrame:
    """Shift local wall-clock ``timestamp_ntz`` columns at ``zone`` to UTC wall time."""
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(c)).alias(c + suffix) for c in columns],
    )


def convert_currency(fct: DataFrame, rates: DataFrame) -> DataFrame:
    """Order payment and value in USD from a daily BRL->USD rate table (date, brl_usd)."""
    day = F.to_date("order_purchase_timestamp").alias("purchase_date")
    r = rates.select(F.col("date").alias("purchase_date"), "brl_usd")
    return fct.select("order_id", day, "payment_amount", "total_order_value").join(r, "purchase_date", "left").select(
        "order_id",
        "purchase_date",
        "brl_usd",
        (F.col("payment_amount") * F.col("brl_usd")).alias("payment_amount_usd"),
        (F.col("total_order_value") * F.col("brl_usd")).alias("total_order_value_usd"),
    )


def salted_lookup(big: DataFrame, small: DataFrame, keys: list[str], salts: int = 32) -> DataFrame:
    """Left-join ``small`` (one row per key, key columns named ``_k0``, ``_k1``...) onto ``big``, spreading hot keys.

    ``big`` rows get a deterministic salt 0..salts-1 from their row id and
    ``small`` rows are repeated once per salt, so the rows of one hot key are
    joined in ``salts`` tasks instead of one.  The result has ``big``'s
    columns plus ``small``'s non-key columns.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    cond = F.col("_salt_b") == F.col("_salt")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = salted_big.withColumnRenamed("_salt", "_salt_b").join(salted_small, cond, "left")
    return joined.drop("_salt_b", "_salt", *[f"_k{i}" for i in range(len(keys))])


def impute_coordinates(geolocation: DataFrame, salts: int = 32) -> DataFrame:
    """Fill missing coordinates with the mean of the same (state, city); flag filled rows.

    The means are one grouped aggregate (partial aggregation keeps a hot
    city's rows from meeting in one task).  They are joined back with a salted
    lookup, because the aggregate is already partitioned by the group and so
    offers adaptive execution no shuffle to split when one city holds a large
    share of the rows.
    """
    keys = ["geolocation_state", "geolocation_city"]
    geo = geolocation.select(
        "geolocation_zip_code_prefix",
        nan_to_null("geolocation_lat").alias("geolocation_lat"),
        nan_to_null("geolocation_lng").alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )
    means = geo.groupBy(*keys).agg(
        F.avg("geolocation_lat").alias("_lat"), F.avg("geolocation_lng").alias("_lng")
    ).select(F.col(keys[0]).alias("_k0"), F.col(keys[1]).alias("_k1"), "_lat", "_lng")
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    filled = (lat.isNull() & F.col("_lat").isNotNull()) | (lng.isNull() & F.col("_lng").isNotNull())
    return salted_lookup(geo, means, keys, salts).select(
        "geolocation_zip_code_prefix",
        F.coalesce(lat, F.col("_lat")).alias("geolocation_lat"),
        F.coalesce(lng, F.col("_lng")).alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
        filled.alias("imputed"),
    )


def late_reviews(reviews: DataFrame, orders: DataFrame, days: int = 60) -> DataFrame:
    """Reviews of delivered orders with calendar days after delivery and a flag beyond ``days``."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_delivered_customer_date"
    )
    after = days_between("review_creation_date", "order_delivered_customer_date")
    return reviews.select("review_id", "order_id", "review_creation_date").join(delivered, "order_id").select(
        "review_id",
        "order_id",
        "review_creation_date",
        "order_delivered_customer_date",
        after.alias("days_after_delivery"),
        (after > days).alias("is_late"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: points, located points and the mean location of the located ones."""
    lat = nan_to_null("geolocation_lat")
    lng = nan_to_null("geolocation_lng")
    located = lat.isNotNull() & lng.isNotNull()
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        count_if(located).alias("located_points"),
        F.avg(F.when(located, lat)).alias("mean_lat"),
        F.avg(F.when(located, lng)).alias("mean_lng"),
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per sentiment: reviews, answered reviews and share, and mean, exact median and longest days to answer."""
    stats = reviews.groupBy("sentiment").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        count_if(F.col("seller_responded")).alias("answered_reviews"),
        F.avg("days_to_respond").alias("avg_days_to_respond"),
        F.max("days_to_respond").alias("max_days_to_respond"),
    )
    median = exact_percentiles(reviews.select("sentiment", "days_to_respond"), ["sentiment"], "days_to_respond", [0.5])
    return stats.join(median.select("sentiment", F.col("value").alias("median_days_to_respond")), "sentiment", "left").select(
        "sentiment",
        "reviews",
        "answered_reviews",
        pct("answered_reviews", "reviews").alias("answered_pct"),
        "avg_days_to_respond",
        "median_days_to_respond",
        "max_days_to_respond",
    )

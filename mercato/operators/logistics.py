"""Where deliveries go, why they are late and where they pile up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.measures import days_to_delivery
from mercato.functions.numeric import count_if, safe_ratio
from mercato.operators.reports import zip_centroids

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two points in degrees (haversine formula)."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def hours_between(start: str, end: str) -> Column:
    """Hours with fractions from one local time to another, negative if the second is earlier."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)").cast("double") / 3600.0


def shipping_routes(items: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per seller and customer state: lines shipped, distance, freight and delivery time.

    Sellers and customers stand at the mean point of their zip prefix.  These points are looked up
    per seller and per customer, before their many lines are joined.  A line without both points
    has no distance and counts in ``items`` only.
    """
    points = zip_centroids(geolocation).where("mean_lat is not null").select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("mean_lat").alias("lat"), F.col("mean_lng").alias("lng"))

    def placed(people: DataFrame, who: str) -> DataFrame:
        kept = people.select(f"{who}_id", f"{who}_state", F.col(f"{who}_zip_code_prefix").alias("zip"))
        return kept.join(points, "zip", "left").select(
            f"{who}_id", f"{who}_state", F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng"))

    days = days_to_delivery("order_delivered_customer_date", "order_purchase_timestamp")
    bought = orders.select("order_id", "customer_id", "delivered_on_time", days.alias("delivery_days")).join(
        placed(customers, "customer"), "customer_id", "left")
    lines = items.select("order_id", "seller_id", "freight_value").join(bought, "order_id").join(placed(sellers, "seller"), "seller_id", "left")
    distance = distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    return lines.withColumn("distance", distance).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.count("distance").alias("located_items"), F.avg("distance").alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"), F.avg("delivery_days").alias("avg_delivery_days"),
        (F.lit(100.0) * safe_ratio(count_if(F.col("delivered_on_time")), F.count(F.lit(1)))).alias("on_time_pct"))


def late_delivery_causes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered lines, late ones, and whether the seller or the carrier made them late.

    A late line is the seller's when it reached the carrier after its shipping limit, the
    carrier's when it was handed over in time, and unexplained when either time is
    missing.  Handling runs from approval to hand-over, transit from there to delivery.
    """
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date", (F.coalesce("days_late", F.lit(0)) > 0).alias("late"),
        hours_between("order_approved_at", "order_delivered_carrier_date").alias("handling"),
        hours_between("order_delivered_carrier_date", "order_delivered_customer_date").alias("transit"))
    lines = items.select("order_id", "seller_id", "shipping_limit_date").join(delivered, "order_id")
    late, overdue = F.col("late"), F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_items"), count_if(late).alias("late_items"), count_if(late & overdue).alias("late_by_seller"),
        count_if(late & ~overdue).alias("late_by_carrier"), count_if(late & overdue.isNull()).alias("late_unexplained"),
        F.avg("handling").alias("avg_handling_hours"), F.avg("transit").alias("avg_transit_hours"))


def order_backlog(orders: DataFrame) -> DataFrame:
    """Per day and customer region: new, delivered, open and overdue orders.

    ``orders`` are the enhanced orders.  Each order becomes at most four changes of the
    counts, which are summed per day before running totals are taken; so the work does not grow
    with the time that orders stay open.  Orders that were canceled or unavailable are left out.
    """
    gone = F.col("order_status").isin("CANCELED", "UNAVAILABLE")
    spans = (
        orders.groupBy("order_id").agg(
            F.to_date(F.min("order_purchase_timestamp")).alias("bought"), F.to_date(F.min("order_delivered_customer_date")).alias("delivered"),
            F.to_date(F.max("order_estimated_delivery_date")).alias("due"), F.coalesce(F.min("region"), F.lit("Unknown")).alias("customer_region"),
            F.coalesce(F.max(gone), F.lit(False)).alias("gone"))
        .where("bought is not null and not gone")
        .withColumn("delivered", F.when(F.col("delivered").isNotNull(), F.greatest("delivered", "bought")))
        .withColumn("overdue", F.when(F.col("due").isNotNull(), F.greatest(F.date_add("due", 1), "bought")))
    )
    is_overdue = F.col("overdue").isNotNull() & (F.col("delivered").isNull() | (F.col("overdue") < F.col("delivered")))

    def change(day: str, when: Column, new: int, delivered: int, overdue: int) -> Column:
        return F.when(when, F.struct(F.col(day).alias("day"), F.lit(new).alias("new"), F.lit(delivered).alias("delivered"),
                                     F.lit(overdue).alias("overdue")))

    arrived = F.col("delivered").isNotNull()
    changes = F.array_compact(F.array(change("bought", F.lit(True), 1, 0, 0), change("delivered", arrived, 0, 1, 0),
                                      change("overdue", is_overdue, 0, 0, 1), change("delivered", is_overdue & arrived, 0, 0, -1)))
    daily = spans.select("customer_region", F.inline(changes)).groupBy("customer_region", "day").agg(
        *[F.sum(c).alias(c) for c in ("new", "delivered", "overdue")])
    # A region's first and last days, then those of all regions: a few rows, each with the whole calendar.
    everywhere = Window.partitionBy(F.lit(0))
    regions = daily.where("new > 0").groupBy("customer_region").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "customer_region", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last"))
    regions = regions.select("customer_region", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("customer_region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("new", "delivered", "overdue")}
    return regions.join(daily, ["customer_region", "day"], "left").select(
        "day", "customer_region", counts["new"].alias("new_orders"), counts["delivered"].alias("delivered_orders"),
        F.sum(counts["new"] - counts["delivered"]).over(so_far).alias("open_orders"),
        F.sum(counts["overdue"]).over(so_far).alias("overdue_orders"))

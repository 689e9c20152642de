"""What was paid, owed and earned: reconciliation per order and statements per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import cents, cents_to_money, count_if, money_sum, nan_to_null


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order_id found in any of the three staged tables: line costs against payments.

    Returns known_order (it has an order row), order_value, paid, difference (paid less
    order_value) and status: 'matched', 'overpaid', 'underpaid', or 'incomplete' when
    one side has no amount.  The tables are stacked and summed in one aggregate, so no table
    has to hold all ids and repeated orders multiply nothing.
    """
    none = F.lit(None).cast("long")
    rows = (
        orders.select("order_id", F.lit(True).alias("known"), none.alias("cost"), none.alias("paid"))
        .union(items.select("order_id", F.lit(False), cents("total_item_cost"), none))
        .union(payments.select("order_id", F.lit(False), none, cents("payment_value")))
    )
    totals = rows.groupBy("order_id").agg(F.max("known").alias("known_order"), F.sum("cost").alias("cost"), F.sum("paid").alias("paid"))
    over = F.col("paid") - F.col("cost")
    status = F.when(over == 0, "matched").when(over > 0, "overpaid").when(over < 0, "underpaid").otherwise("incomplete")
    return totals.select("order_id", "known_order", cents_to_money("cost").alias("order_value"), cents_to_money("paid").alias("paid"),
                         cents_to_money(over).alias("difference"), status.alias("status"))


def last_known(days: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate in force on each day: that of the day itself or else of the latest day before it.

    ``days`` has day, ``rates`` rate_date and brl_usd; rates that are NULL or NaN are
    passed over.  Returns day, rate and rate_day.  Both inputs are reduced to one row per
    calendar day before they are ordered.
    """
    known = rates.select(F.to_date("rate_date").alias("day"), nan_to_null("brl_usd").alias("rate")).where("rate is not null")
    known = known.groupBy("day").agg(F.max("rate").alias("rate"))
    asked = days.select("day").where("day is not null").distinct().withColumn("asked", F.lit(True))
    timeline = asked.join(known, "day", "full")
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate_day = F.when(F.col("rate").isNotNull(), F.col("day"))
    return timeline.select("day", "asked", F.last("rate", True).over(until).alias("rate"),
                           F.last(rate_day, True).over(until).alias("rate_day")).where("asked").drop("asked")


def seller_statements(items: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, sales and freight in BRL and in US dollars.

    A line is converted with the last known rate of its order's first purchase
    date.  earlier_rate_items counts the lines whose rate is from an earlier day,
    unconverted_items those without any rate, which are missing from the dollar sums.
    """
    bought = orders.groupBy("order_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("day"))
    lines = items.select("order_id", "seller_id", "price", "freight_value").join(bought, "order_id", "left")
    lines = lines.join(last_known(bought, rates), "day", "left")
    rate = F.col("rate")
    return lines.groupBy("seller_id", F.to_date(F.trunc("day", "month")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("items"), money_sum("price").alias("sales_brl"), money_sum("freight_value").alias("freight_brl"),
        F.sum(F.col("price") * rate).alias("sales_usd"), F.sum(F.col("freight_value") * rate).alias("freight_usd"),
        count_if(F.col("rate_day") < F.col("day")).alias("earlier_rate_items"), count_if(rate.isNull()).alias("unconverted_items"))

"""Figures to plan with: the stock that past demand asks for, and the orders that wait for dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline.model import Model, report

# Share of weeks, in percent, in which the stock should have been enough.
SERVICE_PERCENT = 95


@report
def weekly_stock_cover(m: Model, service_percent: int = SERVICE_PERCENT) -> DataFrame:
    """Units of each product to have in stock each week so that demand would have been met in most past weeks.

    A product's weeks (from Monday) run from its first order to the last order of all, also those without demand.
    ``stock_units`` is the smallest weekly demand that ``service_percent`` of them don't exceed, ``short_weeks`` counts
    those that do. Weeks of equal demand are counted together, so no product's weeks are listed.
    """
    orders = m.order_header.where(F.col("order_date").isNotNull()).select("order_id", F.trunc("order_date", "week").alias("week"))
    lines = m.order_item.where(F.col("product_card_id").isNotNull()).select(
        "order_id", "product_card_id", F.coalesce("order_item_quantity", F.lit(0)).alias("units"))
    weekly = lines.join(orders, "order_id").groupBy("product_card_id", "week").agg(F.sum("units").alias("units"))
    last = weekly.agg(F.max("week")).scalar()
    spans = weekly.groupBy("product_card_id").agg(
        (F.datediff(last, F.min("week")) / 7 + 1).cast("long").alias("weeks"), F.count(F.lit(1)).alias("_sold"), F.sum("units").alias("_units"))
    idle = spans.select("product_card_id", F.lit(0).cast("long").alias("units"), (F.col("weeks") - F.col("_sold")).alias("_times")).where("_times > 0")
    demands = (weekly.groupBy("product_card_id", "units").agg(F.count(F.lit(1)).alias("_times")).unionByName(idle)
               .groupBy("product_card_id", "units").agg(F.sum("_times").alias("_times")))
    higher = Window.partitionBy("product_card_id").orderBy(F.col("units").desc()).rowsBetween(Window.unboundedPreceding, -1)
    short = F.coalesce(F.sum("_times").over(higher), F.lit(0))
    enough = F.col("_short") * 100 <= (100 - service_percent) * F.col("weeks")
    return (demands.withColumn("_short", short).join(spans, "product_card_id").groupBy("product_card_id", "weeks", "_units")
            .agg(F.min(F.when(enough, F.col("units"))).alias("stock_units"), F.max(F.when(enough, F.col("_short"))).alias("short_weeks"),
                 F.max("units").alias("peak_units"))
            .select("product_card_id", "weeks", (F.col("_units") / F.col("weeks")).alias("mean_units"), "stock_units", "short_weeks", "peak_units"))


@report
def daily_order_backlog(m: Model) -> DataFrame:
    """Orders still waiting to be shipped at the end of each day, per market.

    Days run from a market's first order to its last shipment, with those on which nothing happened. Orders without
    either date, or shipped before they were placed, are left out; orders without a market form a group.
    """
    orders = m.order_header.where("shipping_date >= order_date")
    day = lambda name, received, shipped: F.struct(
        F.col(name).alias("day"), F.lit(received).alias("received"), F.lit(shipped).alias("shipped"))
    happened = orders.select("market_location", F.inline(F.array(day("order_date", 1, 0), day("shipping_date", 0, 1))))
    calendar = (orders.groupBy("market_location").agg(F.explode(F.sequence(F.min("order_date"), F.max("shipping_date"))).alias("day"))
                .select("market_location", "day", F.lit(0).alias("received"), F.lit(0).alias("shipped")))
    daily = happened.unionByName(calendar).groupBy("market_location", "day").agg(F.sum("received").alias("received"), F.sum("shipped").alias("shipped"))
    so_far = Window.partitionBy("market_location").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("open_orders", F.sum(F.col("received") - F.col("shipped")).over(so_far))

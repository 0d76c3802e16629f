"""Wide scorecards that combine several reports into one pass per grain: month and market, category,
customer and shipping mode.

Line measures are reduced to one row per order before any join to order-level tables, so each scorecard
joins order-grain tables on ``order_id`` (one shuffle per side) and aggregates with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.functions import measures as M
from supplyline.functions.sqltext import count_where_sql, mean_money_sql, mean_whole_sql, percent_sql, ratio_sql
from supplyline.model import Model, report
from supplyline.plans.inventory import product_categories


def _lines_per_order(m: Model) -> DataFrame:
    return m.order_item.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_item_quantity").alias("units"),
        F.sum("sales").alias("order_sales"))


@report
def monthly_delivery_scorecard(m: Model) -> DataFrame:
    """Per order month ('yyyy-MM') and market: orders, late, on-time and cancelled counts, late rate, mean
    delay, order profit and the sales of the orders' lines."""
    rows = (m.orders_processing.select("order_id", "delivery_status", "real_shipping_days",
                                       "scheduled_shipment_days")
            .join(m.order_header.select("order_id", "order_date", "market_location", "order_profit_per_order"),
                  "order_id")
            .join(_lines_per_order(m).select("order_id", "order_sales"), "order_id", "left"))
    orders = F.count(F.lit(1))
    late = M.count_where(M.is_late())
    return rows.groupBy(M.year_month("order_date").alias("month"), "market_location").agg(
        orders.alias("orders"), late.alias("late_orders"),
        M.count_where(M.is_on_time()).alias("on_time_orders"),
        M.count_where(M.is_canceled()).alias("canceled_orders"),
        M.percent(late, orders).alias("late_rate"),
        M.mean_whole(F.col("real_shipping_days") - F.col("scheduled_shipment_days")).alias("avg_delay"),
        M.money_sum("order_profit_per_order").alias("total_profit"),
        M.money_sum("order_sales").alias("total_sales"))


MONTHLY_DELIVERY_SCORECARD_SQL = f"""
WITH sales AS (SELECT order_id, sum(sales) AS order_sales FROM order_item GROUP BY order_id)
SELECT strftime(o.order_date, '%Y-%m') AS month, o.market_location,
       count(*) AS orders,
       {count_where_sql("op.delivery_status = 'Late delivery'")} AS late_orders,
       {count_where_sql("op.delivery_status = 'Shipping on time'")} AS on_time_orders,
       {count_where_sql("op.delivery_status = 'Shipping canceled'")} AS canceled_orders,
       {percent_sql(count_where_sql("op.delivery_status = 'Late delivery'"), "count(*)")} AS late_rate,
       {mean_whole_sql("op.real_shipping_days - op.scheduled_shipment_days")} AS avg_delay,
       CAST(sum(o.order_profit_per_order) AS DECIMAL(38,2)) AS total_profit,
       CAST(sum(s.order_sales) AS DECIMAL(38,2)) AS total_sales
FROM orders_processing op
JOIN order_header o ON op.order_id = o.order_id
LEFT JOIN sales s ON s.order_id = o.order_id
GROUP BY 1, 2
"""


@report
def category_inventory_scorecard(m: Model) -> DataFrame:
    """Per category name: lines, units, completed lines, distinct orders and products, turnover, mean profit
    ratio and sales, over lines with a known product, category and order."""
    rows = (m.order_item.select("order_id", "product_card_id", "order_item_quantity", "order_item_profit_ratio",
                                "sales")
            .join(m.order_header.select("order_id", "order_status"), "order_id")
            .join(product_categories(m).select("product_card_id", "category_name"), "product_card_id"))
    orders = F.count_distinct("order_id")
    products = F.count_distinct("product_card_id")
    return rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_item_quantity").cast("bigint").alias("units"),
        M.count_where(M.is_complete()).alias("completed_lines"),
        orders.alias("orders"), products.alias("products"),
        M.ratio(orders, products, M.MEAN_OF_WHOLE).alias("turnover"),
        M.mean_rate("order_item_profit_ratio").alias("avg_profit_ratio"),
        M.money_sum("sales").alias("total_sales"))


CATEGORY_INVENTORY_SCORECARD_SQL = f"""
SELECT c.category_name, count(*) AS lines, CAST(sum(oi.order_item_quantity) AS BIGINT) AS units,
       {count_where_sql("o.order_status = 'COMPLETE'")} AS completed_lines,
       count(DISTINCT oi.order_id) AS orders, count(DISTINCT oi.product_card_id) AS products,
       {ratio_sql("count(DISTINCT oi.order_id)", "count(DISTINCT oi.product_card_id)", 4)} AS turnover,
       {mean_money_sql("oi.order_item_profit_ratio")} AS avg_profit_ratio,
       CAST(sum(oi.sales) AS DECIMAL(38,2)) AS total_sales
FROM order_item oi
JOIN order_header o ON oi.order_id = o.order_id
JOIN product p ON oi.product_card_id = p.product_card_id
JOIN category c ON p.category_id = c.category_id
GROUP BY c.category_name
"""


@report
def customer_value_summary(m: Model) -> DataFrame:
    """One row per customer: orders, lines, units, sales, order profit, first and last order date and late
    orders. Customers without orders get zero counts and null sums and dates; orders of unknown customers
    are ignored."""
    late = m.orders_processing.where(M.is_late()).select("order_id", F.lit(True).alias("_late"))
    orders = (m.order_header.select("order_id", "order_customer_id", "order_date", "order_profit_per_order")
              .join(_lines_per_order(m), "order_id", "left")
              .join(late, "order_id", "left"))
    per_customer = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        M.money_sum("order_sales").alias("total_sales"), M.money_sum("order_profit_per_order").alias("total_profit"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        M.count_where(F.col("_late")).alias("late_orders"))
    rows = m.customer_profile.select("customer_id", "customer_segment").join(per_customer, "customer_id", "left")
    return rows.select(
        "customer_id", "customer_segment",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"), "total_sales", "total_profit",
        "first_order_date", "last_order_date",
        F.coalesce("late_orders", F.lit(0)).cast("bigint").alias("late_orders"))


CUSTOMER_VALUE_SUMMARY_SQL = """
WITH per_order AS (
    SELECT order_id, count(*) AS lines, sum(order_item_quantity) AS units, sum(sales) AS order_sales
    FROM order_item GROUP BY order_id
), late AS (
    SELECT DISTINCT order_id FROM orders_processing WHERE delivery_status = 'Late delivery'
), per_customer AS (
    SELECT o.order_customer_id AS customer_id, count(*) AS orders, sum(p.lines) AS lines, sum(p.units) AS units,
           sum(p.order_sales) AS total_sales, sum(o.order_profit_per_order) AS total_profit,
           min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
           count(l.order_id) AS late_orders
    FROM order_header o
    LEFT JOIN per_order p ON p.order_id = o.order_id
    LEFT JOIN late l ON l.order_id = o.order_id
    GROUP BY 1
)
SELECT c.customer_id, c.customer_segment, CAST(coalesce(pc.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(pc.lines, 0) AS BIGINT) AS lines, CAST(pc.units AS BIGINT) AS units,
       CAST(pc.total_sales AS DECIMAL(38,2)) AS total_sales, CAST(pc.total_profit AS DECIMAL(38,2)) AS total_profit,
       pc.first_order_date, pc.last_order_date, CAST(coalesce(pc.late_orders, 0) AS BIGINT) AS late_orders
FROM customer_profile c LEFT JOIN per_customer pc ON pc.customer_id = c.customer_id
"""


@report
def shipping_mode_scorecard(m: Model) -> DataFrame:
    """Per shipping mode over all processing rows: orders, late and risk-flagged counts, late rate, mean real
    days, mean delay and mean order profit (over rows whose order exists)."""
    rows = m.orders_processing.join(
        m.order_header.select("order_id", "order_profit_per_order"), "order_id", "left")
    orders = F.count(F.lit(1))
    late = M.count_where(M.is_late())
    return rows.groupBy("shipping_mode").agg(
        orders.alias("orders"), late.alias("late_orders"),
        M.count_where(F.col("late_delivery_risk")).alias("risk_flag_orders"),
        M.percent(late, orders).alias("late_rate"),
        M.mean_whole("real_shipping_days").alias("avg_real_days"),
        M.mean_whole(F.col("real_shipping_days") - F.col("scheduled_shipment_days")).alias("avg_delay"),
        M.mean_money("order_profit_per_order").alias("avg_profit_per_order"))


SHIPPING_MODE_SCORECARD_SQL = f"""
SELECT op.shipping_mode, count(*) AS orders,
       {count_where_sql("op.delivery_status = 'Late delivery'")} AS late_orders,
       {count_where_sql("op.late_delivery_risk")} AS risk_flag_orders,
       {percent_sql(count_where_sql("op.delivery_status = 'Late delivery'"), "count(*)")} AS late_rate,
       {mean_whole_sql("op.real_shipping_days")} AS avg_real_days,
       {mean_whole_sql("op.real_shipping_days - op.scheduled_shipment_days")} AS avg_delay,
       {mean_money_sql("o.order_profit_per_order")} AS avg_profit_per_order
FROM orders_processing op LEFT JOIN order_header o ON op.order_id = o.order_id
GROUP BY op.shipping_mode
"""

"""Shipping-mode and order-status reports.

Percentages of a whole take the whole from a scalar subquery (one value computed by its own distributed
aggregate), so no report moves all groups into a single task and no count is fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.functions import measures as M
from supplyline.functions.sqltext import mean_money_sql, mean_whole_sql, percent_sql
from supplyline.model import Model, report


@report
def profit_by_shipping_mode(m: Model) -> DataFrame:
    """Mean order profit per shipping mode."""
    rows = m.orders_processing.select("order_id", "shipping_mode").join(
        m.order_header.select("order_id", "order_profit_per_order"), "order_id")
    return rows.groupBy("shipping_mode").agg(M.mean_money("order_profit_per_order").alias("avg_profit_per_order"))


PROFIT_BY_SHIPPING_MODE_SQL = f"""
SELECT op.shipping_mode, {mean_money_sql("o.order_profit_per_order")} AS avg_profit_per_order
FROM orders_processing op JOIN order_header o ON op.order_id = o.order_id
GROUP BY op.shipping_mode
"""


@report
def late_risk_by_shipping_mode(m: Model) -> DataFrame:
    """Orders flagged at risk of late delivery per shipping mode (the flag, not the delivery status)."""
    return (m.orders_processing.where(F.col("late_delivery_risk"))
            .groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("late_orders")))


LATE_RISK_BY_SHIPPING_MODE_SQL = """
SELECT shipping_mode, count(*) AS late_orders
FROM orders_processing WHERE late_delivery_risk
GROUP BY shipping_mode
"""


@report
def shipping_modes_ranked_by_profit(m: Model) -> DataFrame:
    """Every shipping mode ranked by mean order profit, highest first."""
    return profit_by_shipping_mode(m).orderBy(
        F.col("avg_profit_per_order").desc_nulls_last(), F.col("shipping_mode").asc_nulls_first())


SHIPPING_MODES_RANKED_BY_PROFIT_SQL = PROFIT_BY_SHIPPING_MODE_SQL + "ORDER BY avg_profit_per_order DESC NULLS LAST\n"


@report
def order_status_share_of_orders(m: Model) -> DataFrame:
    """Processing rows per order status as a percentage of all rows of the order table.

    The denominator is the order table, so the shares can sum to other than 100.
    """
    all_orders = m.order_header.agg(F.count(F.lit(1))).scalar()
    return (m.orders_processing.groupBy("order_status").agg(F.count(F.lit(1)).alias("_rows"))
            .select("order_status", M.percent("_rows", all_orders).alias("percentage_order_status")))


ORDER_STATUS_SHARE_OF_ORDERS_SQL = f"""
SELECT order_status, {percent_sql("count(*)", "(SELECT count(*) FROM order_header)")} AS percentage_order_status
FROM orders_processing GROUP BY order_status
"""


@report
def order_status_distribution(m: Model) -> DataFrame:
    """Count and percentage of processing rows per order status."""
    all_rows = m.orders_processing.agg(F.count(F.lit(1))).scalar()
    return (m.orders_processing.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders_count"))
            .withColumn("status_percentage", M.percent("orders_count", all_rows)))


ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, count(*) AS orders_count,
       {percent_sql("count(*)", "(SELECT count(*) FROM orders_processing)")} AS status_percentage
FROM orders_processing GROUP BY order_status
"""


@report
def processing_time_by_shipping_mode(m: Model) -> DataFrame:
    """Mean real shipping days per shipping mode."""
    return m.orders_processing.groupBy("shipping_mode").agg(
        M.mean_whole("real_shipping_days").alias("avg_processing_time"))


PROCESSING_TIME_BY_SHIPPING_MODE_SQL = f"""
SELECT shipping_mode, {mean_whole_sql("real_shipping_days")} AS avg_processing_time
FROM orders_processing GROUP BY shipping_mode
"""

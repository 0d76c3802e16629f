"""Seasonality, product classification and demand history reports.

Calendar windows are built by joining monthly aggregates to shifted copies of themselves (each month
contributes to itself and the two months after it), so no report needs a window over all rows in one task.
Global rankings use ``operators.ranking.running_total``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline.functions import measures as M
from supplyline.functions.sqltext import count_where_sql, percent_sql, ratio_sql
from supplyline.model import Model, report
from supplyline.operators.ranking import running_total
from supplyline.plans.inventory import product_categories


def _shipped_rows(m: Model) -> DataFrame:
    """Processing rows joined to their order, restricted to orders with a shipping date."""
    return (m.orders_processing.select("order_id", "delivery_status")
            .join(m.order_header.select("order_id", "shipping_date"), "order_id")
            .where(F.col("shipping_date").isNotNull()))


@report
def late_rate_moving_average(m: Model) -> DataFrame:
    """Monthly late-delivery rate by shipping month with a pooled three-month moving rate.

    The moving rate pools late and total deliveries of the month and the two calendar months before it;
    months without rows add nothing.
    """
    monthly = (_shipped_rows(m).groupBy(F.trunc("shipping_date", "month").alias("_month"))
               .agg(M.count_where(M.is_late()).alias("late_deliveries"), F.count(F.lit(1)).alias("total_deliveries")))
    spread = (monthly.select(F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("_shift"),
                             "_month", "late_deliveries", "total_deliveries")
              .groupBy(F.add_months("_month", F.col("_shift")).alias("_month"))
              .agg(F.sum("late_deliveries").alias("_late_3m"), F.sum("total_deliveries").alias("_total_3m")))
    return monthly.join(spread, "_month").select(
        M.year_month("_month").alias("month"), "late_deliveries", "total_deliveries",
        M.percent("late_deliveries", "total_deliveries").alias("late_rate"),
        M.percent("_late_3m", "_total_3m").alias("moving_rate_3m"))


LATE_RATE_MOVING_AVERAGE_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', o.shipping_date) AS m,
           {count_where_sql("op.delivery_status = 'Late delivery'")} AS late_deliveries,
           count(*) AS total_deliveries
    FROM orders_processing op JOIN order_header o ON op.order_id = o.order_id
    WHERE o.shipping_date IS NOT NULL
    GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS month, a.late_deliveries, a.total_deliveries,
       {percent_sql("a.late_deliveries", "a.total_deliveries")} AS late_rate,
       {percent_sql("sum(b.late_deliveries)", "sum(b.total_deliveries)")} AS moving_rate_3m
FROM monthly a JOIN monthly b ON b.m BETWEEN a.m - INTERVAL 2 MONTH AND a.m
GROUP BY a.m, a.late_deliveries, a.total_deliveries
"""


@report
def late_rate_by_calendar_month(m: Model) -> DataFrame:
    """Late-delivery rate per calendar month of the year (1-12), pooled over all years, as a seasonal
    profile."""
    late = M.count_where(M.is_late())
    total = F.count(F.lit(1))
    return _shipped_rows(m).groupBy(F.month("shipping_date").alias("month_of_year")).agg(
        late.alias("late_deliveries"), total.alias("total_deliveries"), M.percent(late, total).alias("late_rate"))


LATE_RATE_BY_CALENDAR_MONTH_SQL = f"""
SELECT CAST(month(o.shipping_date) AS INTEGER) AS month_of_year,
       {count_where_sql("op.delivery_status = 'Late delivery'")} AS late_deliveries,
       count(*) AS total_deliveries,
       {percent_sql(count_where_sql("op.delivery_status = 'Late delivery'"), "count(*)")} AS late_rate
FROM orders_processing op JOIN order_header o ON op.order_id = o.order_id
WHERE o.shipping_date IS NOT NULL
GROUP BY 1
"""

# Cumulative revenue, in percent, that closes classes A and B (the rest is C).
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


@report
def product_abc_classes(m: Model) -> DataFrame:
    """ABC classes of sold products by cumulative share of revenue, highest revenue first.

    A product is A while the share of the products ranked before it is below 80%, B below 95%, else C.
    """
    revenue = (m.order_item.groupBy("product_card_id").agg(F.sum(F.coalesce("sales", F.lit(0))).alias("revenue"))
               .join(m.product.select("product_card_id", "product_name"), "product_card_id")
               .withColumn("revenue", F.col("revenue").cast("decimal(38,2)")))
    total = revenue.agg(F.sum("revenue")).scalar()
    ranked = running_total(revenue, [F.col("revenue").desc(), F.col("product_card_id").asc()], "revenue")
    # Compared without a division, whose rounding could lift a share over the limit.
    before = 100 * (F.col("_running") - F.col("revenue"))
    return ranked.select(
        "product_card_id", "product_name", "revenue", F.col("_rank").cast("int").alias("revenue_rank"),
        M.ratio("_running", total, M.MEAN_OF_MONEY, numerator_scale=2, denominator_scale=2)
        .alias("cumulative_share"),
        F.when(before < CLASS_A_PERCENT * total, F.lit("A")).when(before < CLASS_B_PERCENT * total, F.lit("B"))
        .otherwise(F.lit("C")).alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH revenue AS (
    SELECT oi.product_card_id, p.product_name, CAST(sum(coalesce(oi.sales, 0)) AS DECIMAL(38,2)) AS revenue
    FROM order_item oi JOIN product p ON oi.product_card_id = p.product_card_id
    GROUP BY oi.product_card_id, p.product_name
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_card_id) AS INTEGER) AS revenue_rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_card_id ROWS UNBOUNDED PRECEDING) AS running,
           sum(revenue) OVER () AS total
    FROM revenue
)
SELECT product_card_id, product_name, revenue, revenue_rank,
       {ratio_sql("running", "total", 6, numerator_scale=2, denominator_scale=2)} AS cumulative_share,
       CASE WHEN 100 * (running - revenue) < 80 * total THEN 'A'
            WHEN 100 * (running - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


@report
def top_products_per_category(m: Model, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by units within each category name, ties by product id.

    The per-group limit is applied map-side (window group limit) after per-product aggregation.
    """
    units = (m.order_item.groupBy("product_card_id")
             .agg(F.sum(F.coalesce("order_item_quantity", F.lit(0))).cast("bigint").alias("units"))
             .join(product_categories(m), "product_card_id"))
    rank = F.row_number().over(Window.partitionBy("category_name").orderBy(
        F.col("units").desc(), F.col("product_card_id").asc()))
    return (units.withColumn("product_rank", rank).where(F.col("product_rank") <= k)
            .select("category_name", "product_rank", "product_card_id", "product_name", "units"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH units AS (
    SELECT c.category_name, oi.product_card_id, p.product_name,
           CAST(sum(coalesce(oi.order_item_quantity, 0)) AS BIGINT) AS units
    FROM order_item oi JOIN product p ON oi.product_card_id = p.product_card_id
    JOIN category c ON p.category_id = c.category_id
    GROUP BY c.category_name, oi.product_card_id, p.product_name
)
SELECT category_name, product_rank, product_card_id, product_name, units FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY units DESC, product_card_id)
                   AS INTEGER) AS product_rank
    FROM units)
WHERE product_rank <= 3
"""


@report
def product_monthly_demand(m: Model) -> DataFrame:
    """Units, lines, distinct orders and sales per product and order month, the demand history."""
    rows = (m.order_item.select("order_id", "product_card_id", "order_item_quantity", "sales")
            .join(m.order_header.select("order_id", "order_date"), "order_id"))
    return rows.groupBy("product_card_id", M.year_month("order_date").alias("month")).agg(
        F.sum("order_item_quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"), M.money_sum("sales").alias("sales"))


PRODUCT_MONTHLY_DEMAND_SQL = """
SELECT oi.product_card_id, strftime(o.order_date, '%Y-%m') AS month,
       CAST(sum(oi.order_item_quantity) AS BIGINT) AS units, count(*) AS lines,
       count(DISTINCT oi.order_id) AS orders, CAST(sum(oi.sales) AS DECIMAL(38,2)) AS sales
FROM order_item oi JOIN order_header o ON oi.order_id = o.order_id
GROUP BY 1, 2
"""

"""Sketch-based estimates: distinct customers, shipping-day quantiles and frequent products.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary; both keep a fixed-size
buffer per group, merged after map-side partial aggregation, so memory does not grow with the rows of a
group. Frequent products are found with an exact per-product count (a partially aggregated shuffle of one
row per product and task) against a threshold taken from a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.functions.measures import year_month
from supplyline.model import Model, report

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Products on at least this share of all lines count as frequent.
FREQUENT_SHARE = 0.01


@report
def approx_distinct_customers_by_market_month(m: Model) -> DataFrame:
    """Estimated distinct ordering customers per market and order month ('yyyy-MM')."""
    return m.order_header.groupBy("market_location", year_month("order_date").alias("month")).agg(
        F.approx_count_distinct("order_customer_id", DISTINCT_RSD).cast("double").alias("distinct_customers"))


@report
def approx_shipping_days_quantiles(m: Model) -> DataFrame:
    """Estimated median, 90th and 99th percentile of real shipping days per shipping mode."""
    q = F.percentile_approx("real_shipping_days", list(QUANTILES), QUANTILE_ACCURACY)
    return (m.orders_processing.groupBy("shipping_mode").agg(q.alias("_q"))
            .select("shipping_mode", *[F.col("_q")[i].cast("double").alias(name)
                                       for i, name in enumerate(("p50", "p90", "p99"))]))


@report
def approx_frequent_products(m: Model) -> DataFrame:
    """Products on at least one percent of all order lines, with their line counts."""
    lines = m.order_item.agg(F.count(F.lit(1))).scalar()
    per_product = (m.order_item.where(F.col("product_card_id").isNotNull())
                   .groupBy("product_card_id").agg(F.count(F.lit(1)).alias("_lines")))
    return (per_product.where(F.col("_lines") >= F.lit(FREQUENT_SHARE) * lines)
            .select("product_card_id", F.col("_lines").cast("double").alias("estimated_lines")))


# DuckDB statement for the frequent products (exact counts meet the estimate's bound).
APPROX_FREQUENT_PRODUCTS_SQL = f"""
SELECT product_card_id, CAST(count(*) AS DOUBLE) AS estimated_lines
FROM order_item
WHERE product_card_id IS NOT NULL
GROUP BY product_card_id
HAVING count(*) >= {FREQUENT_SHARE} * (SELECT count(*) FROM order_item)
"""

"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.model import Model, report

# Products of one order that a task pairs with the order's others at a time.
BLOCK = 256


@report
def products_bought_together(m: Model, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share an order, and how much more often they do than chance would have it.

    ``orders_together`` counts the orders with both, ``orders_a`` and ``orders_b`` those with each. ``lift`` is
    ``orders_together`` over what independent products would reach: 1 is chance. ``product_a`` is the smaller id as
    text. A product counts once in an order, however many lines or units it has.

    Orders of up to ``block`` products are paired whole. Larger ones are cut into blocks of about that size; each
    product meets one block at a time, so the pairs of an order with thousands of products spread over many tasks.
    """
    lines = m.order_item.where(F.col("product_card_id").isNotNull() & F.col("order_id").isNotNull())
    bought = lines.select("order_id", "product_card_id").distinct()
    sizes = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    large = sizes.where(F.col("_size") > block).select("order_id", F.ceil(F.col("_size") / block).cast("int").alias("_blocks"))
    cut = bought.join(large, "order_id", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    one = cut.select("order_id", F.col("product_card_id").alias("product_a"),
                     F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    other = cut.select("order_id", F.col("product_card_id").alias("product_b"),
                       F.pmod(F.xxhash64("product_card_id"), F.col("_blocks")).cast("int").alias("_block"))
    pairs = (one.join(other, ["order_id", "_block"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    each = bought.groupBy("product_card_id").agg(F.count(F.lit(1)).alias("_orders"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(each.select(F.col("product_card_id").alias("product_a"), F.col("_orders").alias("orders_a")), "product_a")
            .join(each.select(F.col("product_card_id").alias("product_b"), F.col("_orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * sizes.agg(F.count(F.lit(1))).scalar() / by_chance).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT DISTINCT order_id, product_card_id AS product FROM order_item WHERE product_card_id IS NOT NULL AND order_id IS NOT NULL
), each AS (SELECT product, count(*) AS orders FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
       any_value(ea.orders) AS orders_a, any_value(eb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM bought)
           / (CAST(any_value(ea.orders) AS DOUBLE) * any_value(eb.orders)) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product < b.product
JOIN each ea ON ea.product = a.product JOIN each eb ON eb.product = b.product
GROUP BY a.product, b.product
"""

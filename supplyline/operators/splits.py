"""Projection of the clean feed into the seven model tables, one row per key, first line wins.

``keep_first`` keeps, per key, the whole row of the line with the smallest ``source_seq``. It is an
aggregate of ``min(struct(source_seq, ...))``, so each task reduces its lines to one per key before the
shuffle: a key carried by a third of all lines (a department, a hot product) costs one row per task, not a
third of the data in one task. No window sorts a whole key group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.model import feed_job
from supplyline.operators.conform import conform_feed_types

ORDER_COLUMN = "source_seq"
SALTS = 32  # a power of two


def keep_first(rows: DataFrame, key: str, order_by: str = ORDER_COLUMN) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order_by`` (which must be unique)."""
    others = [c for c in rows.columns if c not in (key, order_by)]
    first = F.min(F.struct(order_by, *others)).alias("_first")
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in [order_by, *others]]))


def project_split(clean: DataFrame, spec: schema.TableSpec) -> DataFrame:
    """The clean feed lines reduced to one table's columns (named as in the table) and ``source_seq``."""
    return clean.select(ORDER_COLUMN, *[F.col(spec.source_of(c)).alias(c) for c in spec.names])


def split_table(clean: DataFrame, spec: schema.TableSpec) -> DataFrame:
    """One model table from clean, typed feed lines: first line per key, columns in schema order."""
    return keep_first(project_split(clean, spec), spec.key).select(*spec.names)


def split_all(clean: DataFrame) -> dict[str, DataFrame]:
    """All seven split tables, keyed by split name."""
    return {name: split_table(clean, spec) for name, spec in schema.SPLIT_TABLES.items()}


@feed_job
def split_orders(feed: DataFrame) -> DataFrame:
    """One row per order from its first clean line; department and profit are that line's values."""
    return split_table(conform_feed_types(feed), schema.ORDERS)


@feed_job
def split_order_items(feed: DataFrame) -> DataFrame:
    """One row per order line; ``sales`` is the sales-per-customer field, profit the line's own."""
    return split_table(conform_feed_types(feed), schema.ORDER_ITEM)


@feed_job
def split_customers(feed: DataFrame) -> DataFrame:
    """One row per customer; a customer whose street changes later keeps the earliest street."""
    return split_table(conform_feed_types(feed), schema.CUSTOMER)


@feed_job
def split_products(feed: DataFrame) -> DataFrame:
    """One row per product; its category comes from the product's own category field."""
    return split_table(conform_feed_types(feed), schema.PRODUCT)


@feed_job
def split_categories(feed: DataFrame) -> DataFrame:
    """One row per category id; two ids may share a name."""
    return split_table(conform_feed_types(feed), schema.CATEGORY)


@feed_job
def split_departments(feed: DataFrame) -> DataFrame:
    """One row per department id."""
    return split_table(conform_feed_types(feed), schema.DEPARTMENT)


@feed_job
def split_orders_processing(feed: DataFrame) -> DataFrame:
    """One row per order of payment, shipping and status fields, copied as given."""
    return split_table(conform_feed_types(feed), schema.ORDERS_PROCESSING)


def split_keys(clean: DataFrame) -> DataFrame:
    """(table_name, key_value, source_seq) for every clean line and each of the seven splits.

    One narrow pass turns each line into seven small rows; null keys are kept so callers can count them.
    """
    keys = [F.struct(F.lit(name).alias("table_name"),
                     F.col(spec.source_of(spec.key)).cast("string").alias("key_value"),
                     F.col(ORDER_COLUMN).alias(ORDER_COLUMN))
            for name, spec in schema.SPLIT_TABLES.items()]
    return clean.select(F.inline(F.array(*keys)))


def key_rejects(clean: DataFrame) -> DataFrame:
    """Lines each split drops because an earlier line has the same non-null key.

    A department can hold a third of all lines, so the lines of a key are dealt over ``SALTS`` groups. Each group that
    has lines learns the key's first line. There can be nearly as many groups as lines, so they are never broadcast.
    """
    group = ["table_name", "key_value", "_salt"]
    # Both sides of the join read these rows from one shuffle, so the feed is converted once.
    keys = (split_keys(clean).where(F.col("key_value").isNotNull() & F.col(ORDER_COLUMN).isNotNull())
            .withColumn("_salt", F.xxhash64(ORDER_COLUMN).bitwiseAND(F.lit(SALTS - 1))).repartition(*group))
    whole_key = Window.partitionBy("table_name", "key_value")
    kept = (keys.groupBy(*group).agg(F.min(ORDER_COLUMN).alias("_first"), F.count("*").alias("_lines"))
            .select(*group, F.min("_first").over(whole_key).alias("kept_source_seq"), F.sum("_lines").over(whole_key).alias("_lines"))
            .where("_lines > 1").drop("_lines"))
    return (keys.join(kept.hint("merge"), group).where(F.col(ORDER_COLUMN) != F.col("kept_source_seq"))
            .select("table_name", "key_value", ORDER_COLUMN, "kept_source_seq"))


@feed_job
def primary_key_rejects(feed: DataFrame) -> DataFrame:
    """Per split table, the clean feed lines that lose their key to an earlier line, with the winner's
    position. Exact copies are reported like any other loser; one line can lose in several tables."""
    return key_rejects(conform_feed_types(feed))

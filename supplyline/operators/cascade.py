"""Cascading deletes and key changes over the model, as the schema's ON DELETE/UPDATE CASCADE rules would.

Both return a new ``Model`` and a DataFrame describing what changed, and are written to a new location by
``write_model``: Parquet has no multi-table transaction, so the old tables stay readable until the new
set is complete. Deleted and changed keys are carried as DataFrames, so key sets of any size are joined,
never collected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.model import Model


def _keys(spark: SparkSession, keys, spark_type: str) -> DataFrame:
    """Keys given as a one-column DataFrame or a Python collection, as column ``_key`` of the given type."""
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast(spark_type).alias("_key"))
    return spark.createDataFrame([(k,) for k in (keys or ())], f"_key {spark_type}")


def _present(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``keys``."""
    return df.join(keys.withColumnRenamed("_key", column), column, "left_semi")


def _removed(table: str, rows: DataFrame) -> DataFrame:
    key = schema.TABLES_BY_NAME[table].key
    return rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"))


def cascade_delete(m: Model, customer_ids: Iterable | DataFrame = (), category_ids: Iterable | DataFrame = (),
                   department_ids: Iterable | DataFrame = ()) -> tuple[Model, DataFrame]:
    """Delete customers, categories and departments with every row that depends on them.

    Removed: the parent rows with those keys; orders of a removed customer or department; products of a
    removed category; lines of a removed order or product; processing rows of a removed order. Rows that
    were already orphans, null references and keys absent from the parent stay. Returns the reduced model
    and one (table_name, row_key) row per removed row.
    """
    spark = m.spark
    customers = _present(m.customer_profile, "customer_id", _keys(spark, customer_ids, "string"))
    categories = _present(m.category, "category_id", _keys(spark, category_ids, "string"))
    departments = _present(m.department, "department_id", _keys(spark, department_ids, "bigint"))

    gone_customers = customers.select(F.col("customer_id").alias("_key"))
    gone_departments = departments.select(F.col("department_id").alias("_key"))
    gone_categories = categories.select(F.col("category_id").alias("_key"))
    orders = _present(m.order_header, "order_customer_id", gone_customers).unionByName(
        _present(m.order_header, "department_id", gone_departments)
        .join(gone_customers.withColumnRenamed("_key", "order_customer_id"), "order_customer_id", "left_anti"))
    products = _present(m.product, "category_id", gone_categories)

    gone_orders = orders.select(F.col("order_id").alias("_key"))
    gone_products = products.select(F.col("product_card_id").alias("_key"))
    items = _present(m.order_item, "order_id", gone_orders).unionByName(
        _present(m.order_item, "product_card_id", gone_products)
        .join(gone_orders.withColumnRenamed("_key", "order_id"), "order_id", "left_anti"))
    processing = _present(m.orders_processing, "order_id", gone_orders)

    removed = {"customer_profile": customers, "category": categories, "department": departments,
               "order_header": orders, "product": products, "order_item": items, "orders_processing": processing}
    kept = {}
    for name, rows in removed.items():
        key = schema.TABLES_BY_NAME[name].key
        kept[name] = m.table(name).join(rows.select(key), key, "left_anti")
    report = functools.reduce(lambda a, b: a.unionByName(b),
                              [_removed(name, rows) for name, rows in removed.items()])
    return m.with_tables(**kept), report


class KeyMappingError(ValueError):
    """A key mapping that would leave a null, repeated or colliding key."""


PARENT_TABLES = ("customer_profile", "order_header", "product", "category", "department")


def validate_mapping(m: Model, table: str, mapping: DataFrame) -> None:
    """Raise ``KeyMappingError`` if an old key repeats, or a new key is null, repeats, or equals a key that stays.

    One small distributed aggregate; only four counts reach the driver.
    """
    key = schema.TABLES_BY_NAME[table].key
    parent_keys = m.table(table).select(F.col(key).alias("_key"))
    changing = mapping.join(parent_keys.withColumnRenamed("_key", "old_key"), "old_key", "left_semi")
    kept_keys = parent_keys.join(changing.select(F.col("old_key").alias("_key")), "_key", "left_anti")
    null_new = changing.where(F.col("new_key").isNull()).agg(F.count(F.lit(1)).alias("n"))
    repeated = (changing.where(F.col("new_key").isNotNull()).groupBy("new_key").count()
                .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n")))
    split = changing.groupBy("old_key").count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
    colliding = (changing.select(F.col("new_key").alias("_key")).join(kept_keys, "_key", "left_semi")
                 .agg(F.count(F.lit(1)).alias("n")))
    counts = (null_new.select(F.col("n").alias("null_new"))
              .crossJoin(repeated.select(F.col("n").alias("repeated")))
              .crossJoin(split.select(F.col("n").alias("repeated_old")))
              .crossJoin(colliding.select(F.col("n").alias("colliding"))).first())
    problems = {k: v for k, v in counts.asDict().items() if v}
    if problems:
        raise KeyMappingError(f"key mapping for {table} rejected: {problems}")


def _mapping(spark: SparkSession, mapping, spark_type: str) -> DataFrame:
    if isinstance(mapping, DataFrame):
        return mapping.select(F.col("old_key").cast(spark_type), F.col("new_key").cast(spark_type))
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    return spark.createDataFrame(list(pairs), f"old_key {spark_type}, new_key {spark_type}")


def cascade_update_keys(m: Model, table: str, mapping) -> tuple[Model, DataFrame]:
    """Change keys of a parent table by an (old_key, new_key) mapping, carrying each change into every
    child column that refers to it. All pairs apply in one step, so swaps are valid.

    Old keys absent from the table change nothing (not even orphan references to them). Raises
    ``KeyMappingError`` before anything is computed if an old key repeats, or a new key is null, repeats, or equals
    a kept key.
    Returns the updated model and one row per changed cell: table_name, column_name, row_key (after the
    change), old_value and new_value, as text.
    """
    if table not in PARENT_TABLES:
        raise ValueError(f"{table} is not a parent table; expected one of {PARENT_TABLES}")
    spec = schema.TABLES_BY_NAME[table]
    mapping = _mapping(m.spark, mapping, spec.spark_type(spec.key))
    validate_mapping(m, table, mapping)
    changing = mapping.join(m.table(table).select(F.col(spec.key).alias("old_key")), "old_key", "left_semi")

    updated: dict[str, DataFrame] = {}
    changes: list[DataFrame] = []
    targets = [(table, spec.key)] + [(fk.child, fk.column) for fk in schema.FOREIGN_KEYS if fk.parent == table]
    for child, column in targets:
        df = updated.get(child, m.table(child))
        child_key = schema.TABLES_BY_NAME[child].key
        joined = df.join(changing.withColumnRenamed("old_key", column), column, "left")
        new_value = F.coalesce(F.col("new_key"), F.col(column))
        row_key = new_value if column == child_key else F.col(child_key)
        changes.append(joined.where(F.col("new_key").isNotNull()).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            row_key.cast("string").alias("row_key"), F.col(column).cast("string").alias("old_value"),
            F.col("new_key").cast("string").alias("new_value")))
        updated[child] = joined.select(*[new_value.alias(c) if c == column else F.col(c) for c in df.columns])
    report = functools.reduce(lambda a, b: a.unionByName(b), changes)
    return m.with_tables(**updated), report

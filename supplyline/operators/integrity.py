"""Integrity of the seven-table model as set-based jobs: required columns, references and unique keys.

The declared schema names these rules and leaves them to the database; Parquet tables enforce none of
them, so they are checked here in bulk. Each check is one aggregate or one anti-join per rule. The anti
joins shuffle child and parent on the reference (or broadcast a parent that Spark measures as small), and
adaptive execution splits a child key that holds a large share of rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions.measures import count_where
from supplyline.model import Model, report


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


@report
def check_not_null(m: Model) -> DataFrame:
    """Null rows for each primary key and each declared required column (eleven rules, zeros included)."""
    by_table: dict[str, list[str]] = {}
    for table, column in schema.NOT_NULL_RULES:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = m.table(table).agg(*[count_where(F.col(c).isNull()).alias(c) for c in columns])
        rules = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                          F.col(c).alias("null_rows")) for c in columns]
        frames.append(counts.select(F.inline(F.array(*rules))))
    return _union(frames)


def dangling_references(m: Model, fk: schema.ForeignKey) -> DataFrame:
    """Child rows whose non-null reference matches no parent key (a null reference passes)."""
    child_key = schema.TABLES_BY_NAME[fk.child].key
    parent_key = schema.TABLES_BY_NAME[fk.parent].key
    child = m.table(fk.child).where(F.col(fk.column).isNotNull()).select(
        F.col(child_key).alias("_child_key"), F.col(fk.column).alias("_ref"))
    parent = m.table(fk.parent).select(F.col(parent_key).alias("_ref"))
    return child.join(parent, "_ref", "left_anti")


@report
def check_foreign_keys(m: Model) -> DataFrame:
    """Child rows pointing to no parent, on the six references: constraint, child table, the child row's
    own key and the dangling value, as text."""
    frames = [dangling_references(m, fk).select(
        F.lit(fk.name).alias("constraint_name"), F.lit(fk.child).alias("child_table"),
        F.col("_child_key").cast("string").alias("child_key"), F.col("_ref").cast("string").alias("fk_value"))
        for fk in schema.FOREIGN_KEYS]
    return _union(frames)


def repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct non-null key that occurs more than once, with its number of rows."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


@report
def model_integrity_summary(m: Model) -> DataFrame:
    """Violations of every rule in one report: eleven not-null rules, six references and seven keys.

    Primary-key violations count every row whose non-null key occurs more than once.
    """
    not_null = check_not_null(m).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("check_name"),
        F.col("null_rows").alias("violations"))
    references = [dangling_references(m, fk).agg(F.count(F.lit(1)).alias("violations"))
                  .select(F.lit(f"foreign_key:{fk.name}").alias("check_name"), "violations")
                  for fk in schema.FOREIGN_KEYS]
    keys = [repeated_key_rows(m.table(t.name), t.key)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(f"primary_key:{t.name}").alias("check_name"), "violations")
            for t in (schema.ORDERS, schema.ORDER_ITEM, schema.ORDERS_PROCESSING, schema.CUSTOMER,
                      schema.PRODUCT, schema.CATEGORY, schema.DEPARTMENT)]
    return _union([not_null, *references, *keys])


def _not_null_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
        for t, c in schema.NOT_NULL_RULES)


def _dangling_sql(fk: schema.ForeignKey) -> str:
    child_key = schema.TABLES_BY_NAME[fk.child].key
    parent_key = schema.TABLES_BY_NAME[fk.parent].key
    return (f"SELECT '{fk.name}' AS constraint_name, '{fk.child}' AS child_table, "
            f"CAST(c.{child_key} AS VARCHAR) AS child_key, CAST(c.{fk.column} AS VARCHAR) AS fk_value "
            f"FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL "
            f"AND c.{fk.column} NOT IN (SELECT {parent_key} FROM {fk.parent} WHERE {parent_key} IS NOT NULL)")


# DuckDB statements stating the same results as the checks above.
CHECK_NOT_NULL_SQL = _not_null_sql()

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_dangling_sql(fk) for fk in schema.FOREIGN_KEYS)

MODEL_INTEGRITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'not_null:{t}.{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
     for t, c in schema.NOT_NULL_RULES]
    + [f"SELECT 'foreign_key:{fk.name}' AS check_name, count(*) AS violations FROM ({_dangling_sql(fk)})"
       for fk in schema.FOREIGN_KEYS]
    + [f"SELECT 'primary_key:{t.name}' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM "
       f"(SELECT count(*) AS n FROM {t.name} WHERE {t.key} IS NOT NULL GROUP BY {t.key} HAVING count(*) > 1)"
       for t in (schema.ORDERS, schema.ORDER_ITEM, schema.ORDERS_PROCESSING, schema.CUSTOMER, schema.PRODUCT,
                 schema.CATEGORY, schema.DEPARTMENT)])

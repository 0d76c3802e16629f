"""Integrity checks on a small made-up model with injected faults, and cascades on the regular tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.model import Model, load_model
from supplyline.operators import cascade, integrity

from conftest import as_bag, table_dir


def _empty(spark, spec):
    return spark.createDataFrame([], spec.ddl)


@pytest.fixture(scope="module")
def faulty(spark):
    # Made-up rows: a null key, a repeated key, a dangling customer and a dangling product.
    d = dt.date(2017, 1, 1)
    orders = spark.createDataFrame([
        ("o1", "c1", d, "COMPLETE", None, "Europe", None, None, None, None, None, 1),
        ("o2", "c9", d, "COMPLETE", None, "Europe", None, None, None, None, None, 1),
        ("o2", "c1", d, "PENDING", None, "Europe", None, None, None, None, None, None),
        (None, "c1", d, "PENDING", None, "Europe", None, None, None, None, None, 7),
    ], schema.ORDERS.ddl)
    items = spark.createDataFrame([
        ("i1", "o1", "p1", None, None, None, None, None, 1, None, None, None),
        ("i2", "o1", "p404", None, None, None, None, None, 1, None, None, None),
        ("i3", None, None, None, None, None, None, None, 1, None, None, None),
    ], schema.ORDER_ITEM.ddl)
    customers = spark.createDataFrame([("c1",) + (None,) * 12], schema.CUSTOMER.ddl)
    products = spark.createDataFrame([("p1", "k1", "P", None, None, None, "0")], schema.PRODUCT.ddl)
    categories = spark.createDataFrame([("k1", "K")], schema.CATEGORY.ddl)
    departments = spark.createDataFrame([(1, "D")], schema.DEPARTMENT.ddl)
    return Model(order_header=orders, order_item=items, orders_processing=_empty(spark, schema.ORDERS_PROCESSING),
                 customer_profile=customers, product=products, category=categories, department=departments)


def test_not_null_counts(faulty):
    got = {(r.table_name, r.column_name): r.null_rows for r in integrity.check_not_null(faulty).collect()}
    assert len(got) == 11
    assert got[("order_header", "order_id")] == 1
    assert got[("order_item", "order_id")] == 1
    assert got[("customer_profile", "customer_street")] == 1
    assert got[("product", "product_status")] == 0


def test_foreign_keys_find_dangling_references(faulty):
    got = as_bag(integrity.check_foreign_keys(faulty).collect())
    assert ("customer_fk", "order_header", "o2", "c9") in got
    assert ("product_card_fk", "order_item", "i2", "p404") in got
    assert ("department_fk", "order_header", None, "7") in got
    assert len(got) == 3


def test_summary_counts_every_rule(faulty):
    got = {r.check_name: r.violations for r in integrity.model_integrity_summary(faulty).collect()}
    assert len(got) == 24
    assert got["primary_key:order_header"] == 2
    assert got["foreign_key:customer_fk"] == 1
    assert got["not_null:order_header.order_id"] == 1


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return load_model(spark, table_dir(data_dir, "sf0.001"))


def test_cascade_delete_removes_exactly_the_dependents(model):
    customers = model.customer_profile.where(F.col("customer_segment") == "Consumer").select("customer_id")
    reduced, removed = cascade.cascade_delete(model, customers, ["1"], [2])
    removed_count = removed.count()
    before = sum(df.count() for df in model.tables().values())
    after = sum(df.count() for df in reduced.tables().values())
    assert before - after == removed_count > 0
    orphans_before = {r.check_name: r.violations for r in integrity.model_integrity_summary(model).collect()}
    orphans_after = {r.check_name: r.violations for r in integrity.model_integrity_summary(reduced).collect()}
    for name in orphans_before:
        if name.startswith("foreign_key"):
            assert orphans_after[name] <= orphans_before[name], name


def test_cascade_update_carries_keys_and_allows_swaps(model):
    ids = [r.customer_id for r in model.customer_profile.orderBy("customer_id").limit(2).collect()]
    updated, changes = cascade.cascade_update_keys(model, "customer_profile", {ids[0]: ids[1], ids[1]: ids[0]})
    assert changes.where(F.col("table_name") == "customer_profile").count() == 2
    moved = model.order_header.where(F.col("order_customer_id").isin(ids)).count()
    assert changes.where(F.col("table_name") == "order_header").count() == moved
    assert updated.customer_profile.count() == model.customer_profile.count()


def test_cascade_update_rejects_colliding_keys(model):
    ids = [r.customer_id for r in model.customer_profile.orderBy("customer_id").limit(2).collect()]
    with pytest.raises(cascade.KeyMappingError):
        cascade.cascade_update_keys(model, "customer_profile", {ids[0]: ids[1]})

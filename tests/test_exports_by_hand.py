"""Histories, baskets, spellings and feed quality on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions import names
from supplyline.model import Model, load_model
from supplyline.operators import conform, history, profiling, sequences
from supplyline.operators.ranking import equal_groups
from supplyline.plans import baskets, learning
from supplyline.sources import catalog

from conftest import as_bag, duck, table_dir


def raw_lines(spark, columns: str, rows: list[tuple], archive: bool = False):
    """Feed lines with the given columns; all others are null."""
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
    fields = [(F.col(n) if n in given.columns else F.lit(None)).cast("bigint" if n == "source_seq" else "string").alias(n)
              for n in schema.FEED_NAMES]
    return given.select(*fields, *([F.col("export_date").cast("date").alias("export_date")] if archive else []))


def model_of(spark, **tables: tuple[str, list[tuple]]) -> Model:
    """A model with the given columns and rows; other columns are null and other tables empty."""
    built = {}
    for spec in schema.MODEL_TABLES:
        columns, rows = tables.get(spec.name, (spec.key, []))
        given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
        built[spec.name] = given.select(*[(F.col(c) if c in given.columns else F.lit(None)).cast(spec.spark_type(c)).alias(c) for c in spec.names])
    return Model(**built)


def test_late_copies_do_not_bring_an_old_address_back(spark):
    feed = raw_lines(spark, "source_seq customer_id customer_street customer_city order_item_id order_item_quantity", [
        ("1", "a", "Oak 1", "Rome", "i1", "1"), ("2", "a", "Oak 1", "Rome", "i2", "1"), ("3", "a", "Elm 2", "Rome", "i3", "1"),
        ("4", "a", "Oak 1", "Rome", "i1", "1"),   # line 1 once more
        ("5", "a", "Elm 2", None, "i4", "1"), ("6", "a", "Elm 2", None, "i5", "1"),
        ("7", "a", "Bad 3", "Rome", "i6", "abc"),  # its quantity fails, so the line is quarantined
        ("8", "a", "Oak 1", "Rome", "i7", "1"),    # really moved back
        ("9", "b", None, None, "i8", "1"), ("10", None, "Oak 1", "Rome", "i9", "1")])
    found = [(r.customer_id, r.version, r.customer_street, r.customer_city, r.valid_from_seq, r.valid_to_seq)
             for r in history.customer_address_history(feed).collect()]
    assert as_bag(found) == as_bag([
        ("a", 1, "Oak 1", "Rome", 1, 3), ("a", 2, "Elm 2", "Rome", 3, 5), ("a", 3, "Elm 2", None, 5, 8),
        ("a", 4, "Oak 1", "Rome", 8, None), ("b", 1, None, None, 9, None)])


@pytest.mark.parametrize("slice_rows", [1, 3, 7, 1000])
def test_a_key_cut_into_slices_gives_the_same_changes(spark, slice_rows):
    values = "a a b b b a c c c c a a b".split()
    rows = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)] + [("other", 4, "a")], "key string, at bigint, value string")
    changed = sequences.number(sequences.changes(rows, "key", "at", ["value"], slice_rows), "key", "at", slice_rows)
    found = [(r._number, r["at"], r.value, r._before and r._before.value, r._next) for r in changed.where("key = 'k'").collect()]
    assert sorted(found) == [(1, 0, "a", None, 2), (2, 2, "b", "a", 5), (3, 5, "a", "b", 6), (4, 6, "c", "a", 10), (5, 10, "a", "c", 12), (6, 12, "b", "a", None)]


def test_status_transitions_pass_over_missing_statuses(spark):
    archive = raw_lines(spark, "source_seq order_id order_status", [
        ("1", "o1", "PENDING"), ("2", "o1", None), ("3", "o1", "COMPLETE"), ("4", "o1", "PENDING"), ("5", "o1", "COMPLETE"),
        ("6", "o2", "PENDING"), ("7", "o2", "PENDING"), ("8", "o3", "PENDING"), ("9", "o3", "COMPLETE"), ("10", None, "CLOSED")])
    assert as_bag(history.order_status_transitions(archive).collect()) == [("COMPLETE", "PENDING", 1), ("PENDING", "COMPLETE", 2)]


def test_quarantine_summary_has_clean_days_and_whole_days(spark):
    archive = raw_lines(spark, "source_seq export_date sales order_item_quantity late_delivery_risk customer_city", [
        ("1", "2017-10-01", "1,5", "n/a", "Y", "x" * 256), ("2", "2017-10-01", "1,5", "2", "1", "Rome"), ("3", "2017-10-01", "1.5", None, None, None),
        ("4", "2017-10-02", "1.5", "2", "0", "Rome")], archive=True)
    first, second = datetime.date(2017, 10, 1), datetime.date(2017, 10, 2)
    assert as_bag(profiling.quarantine_summary(archive).collect()) == as_bag([
        (first, None, None, 5, 2, 3), (first, "sales", "bad_value", 2, 2, 3), (first, "order_item_quantity", "bad_value", 1, 1, 3),
        (first, "late_delivery_risk", "bad_value", 1, 1, 3), (first, "customer_city", "too_long", 1, 1, 3), (second, None, None, 0, 0, 1)])


def test_spellings_unite_and_a_second_run_finds_none(spark):
    cities = ["Mexico", "Mexico", " MÉXICO", "México ", "San  Juan", "San Juan", "Rome", None, "Sanjuan"]
    feed = raw_lines(spark, "source_seq order_city", [(str(i), city) for i, city in enumerate(cities)])
    found = profiling.unify_spellings(feed)
    assert as_bag(found.collect()) == as_bag([
        ("order_city", "Mexico", 2, "Mexico"), ("order_city", " MÉXICO", 1, "Mexico"), ("order_city", "México ", 1, "Mexico"),
        ("order_city", "San  Juan", 1, "San  Juan"), ("order_city", "San Juan", 1, "San  Juan")])
    again = names.respell(feed, found, ["order_city"])
    assert again.count() == len(cities) and profiling.unify_spellings(again).count() == 0


@pytest.mark.parametrize("block", [1, 2, 256])
def test_products_bought_together(spark, block):
    lines = [("o1", "9"), ("o1", "10"), ("o1", "10"), ("o1", "a"), ("o2", "9"), ("o2", "10"), ("o3", "a"), ("o4", None), ("o5", "10")]
    m = model_of(spark, order_item=("order_item_id order_id product_card_id", [(str(i), *line) for i, line in enumerate(lines)]))
    assert as_bag(baskets.products_bought_together(m, block).collect()) == as_bag([
        ("10", "9", 2, 3, 2, 2 * 4 / 6), ("10", "a", 1, 3, 2, 4 / 6), ("9", "a", 1, 2, 2, 1.0)])


@pytest.mark.parametrize("rows, sizes", [(23, [3, 3, 3] + [2] * 7), (20, [2] * 10), (4, [1] * 4), (0, [])])
def test_equal_groups(spark, rows, sizes):
    cut = equal_groups(spark.range(rows), [F.col("id").desc()], 10, "part").collect()
    assert [sum(r.part == g for r in cut) for g in range(1, len(sizes) + 1)] == sizes and len(cut) == sum(sizes)
    assert sorted(cut, key=lambda r: -r.id) == sorted(cut, key=lambda r: (r.part, -r.id))


def test_calibration_covers_all_held_out_orders(spark, data_dir):
    m = load_model(spark, table_dir(data_dir, "sf0.01"))
    deciles = sorted(learning.late_risk_calibration(m).collect())
    held_out = learning.late_risk_rows(m).where(learning.is_held_out("order_id"))
    assert sum(r.orders for r in deciles) == held_out.count() and sum(r.flagged_late for r in deciles) == held_out.where("label = 1").count()
    assert [r.mean_score for r in deciles] == sorted(r.mean_score for r in deciles)
    share = lambda rows: sum(r.flagged_late for r in rows) / sum(r.orders for r in rows)
    assert share(deciles[7:]) - share(deciles[:3]) >= 0.2


def test_readers_find_a_whole_table_when_a_job_stops_midway(spark):
    old = catalog.replace_table(spark.range(5).toDF("old"), "switching.t")
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("new"))
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(broken, "switching.t")
    assert spark.table("switching.t").columns == ["old"] and old.count() == 5
    version = catalog.write_version(spark.range(7).toDF("new"), "switching.t", 3, "new")
    assert spark.table("switching.t").columns == ["old"]
    assert catalog.switch_table(spark, "switching.t", version).count() == 7 and spark.table("switching.t").columns == ["new"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements(spark, data_dir, folder):
    where = table_dir(data_dir, folder)
    con = duck(where)
    assert as_bag(baskets.products_bought_together(spark, where).collect()) == as_bag(con.sql(baskets.PRODUCTS_BOUGHT_TOGETHER_SQL).fetchall())
    assert as_bag(history.order_status_transitions(spark, where).collect()) == as_bag(con.sql(history.ORDER_STATUS_TRANSITIONS_SQL).fetchall())


def test_text_is_too_long_by_characters_not_bytes(spark):
    feed = raw_lines(spark, "source_seq order_city order_state", [("1", "é" * 255, None), ("2", "é" * 256, "x"), ("3", None, None), ("4", "x", "y" * 256)])
    assert [r.source_seq for r in conform.clean_lines(feed).collect()] == [1, 3]

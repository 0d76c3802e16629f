"""Planning, dashboard and reconciliation on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from supplyline.operators import reconcile
from supplyline.plans import planning

from conftest import as_bag
from test_exports_by_hand import model_of, raw_lines


def test_backlog_has_quiet_days_and_ends_at_zero(spark):
    m = model_of(spark, order_header=("order_id market_location order_date shipping_date", [
        ("1", "Europe", "2017-01-01", "2017-01-04"), ("2", "Europe", "2017-01-01", "2017-01-01"), ("3", "Europe", "2017-01-02", "2017-01-04"),
        ("4", None, "2017-01-01", "2017-01-02"), ("5", "USCA", "2017-01-03", None), ("6", "USCA", "2017-01-03", "2017-01-02")]))
    day = lambda n: datetime.date(2017, 1, n)
    assert as_bag(planning.daily_order_backlog(m).collect()) == as_bag([
        ("Europe", day(1), 2, 1, 1), ("Europe", day(2), 1, 0, 2), ("Europe", day(3), 0, 0, 2), ("Europe", day(4), 0, 2, 0), (None, day(1), 1, 0, 1), (None, day(2), 0, 1, 0)])


def test_stock_covers_95_of_100_weeks(spark):
    first = datetime.date(2017, 1, 2)  # a Monday
    orders = [(str(i), str(first + datetime.timedelta(weeks=i, days=i % 7))) for i in range(40)]
    lines = [("steady", str(i), "2") for i in range(40)] + [("steady", "7", "5"), ("steady", "8", "1"), ("steady", "9", "9")]
    lines += [("new", "30", "4"), ("new", "30", None), ("new", "39", "1"), ("rare", "0", "3"), (None, "1", "1"), ("steady", "gone", "99")]
    m = model_of(spark, order_header=("order_id order_date", orders),
                 order_item=("order_item_id product_card_id order_id order_item_quantity", [(str(i), *line) for i, line in enumerate(lines)]))
    assert as_bag(planning.weekly_stock_cover(m).collect()) == as_bag([
        ("steady", 40, 95 / 40, 3, 2, 11), ("new", 10, 0.5, 4, 0, 4), ("rare", 40, 3 / 40, 0, 1, 3)])


def test_conflicts_count_lines_that_a_split_drops(spark):
    feed = raw_lines(spark, "source_seq department_id department_name category_id category_name", [
        ("1", "3", "Sport", "k", None), ("2", "3", "Sport", "k", "Hats"), ("3", "3.0", "sport", "k", None), ("4", "3", "sport", "k", None), ("5", "4", "Toys", None, "x")])
    found = {(r.table_name, r.column_name): (r["keys"], r.conflicting_keys, r.differing_lines) for r in reconcile.split_value_conflicts(feed).collect()}
    assert len(found) == 57 - 7
    assert found["department", "department_name"] == (2, 1, 2) and found["category", "category_name"] == (1, 1, 1) and found["orders", "order_date"] == (0, 0, 0)


def test_the_feed_is_converted_once(spark, tmp_path):
    raw_lines(spark, "source_seq department_id department_name", [("1", "1", "Sport")]).write.parquet(f"{tmp_path}/raw")
    feed = spark.read.parquet(f"{tmp_path}/raw")
    # Counting reads the typed copy, not the raw feed again for each split.
    for counts in (reconcile.split_value_conflicts(feed), reconcile.compare_model_with_feed(feed, model_of(spark))):
        assert counts.inputFiles() and not set(counts.inputFiles()) & set(feed.inputFiles())


def test_model_and_feed_are_compared_by_value(spark):
    feed = raw_lines(spark, "source_seq department_id department_name", [("1", "1", "Sport"), ("2", "2.0", "Toys"), ("3", "3", None), ("4", "3", "late"), ("5", "5", "New")])
    m = model_of(spark, department=("department_id department_name", [("1", "Sport"), ("2", "toys"), ("3", None), ("4", "Old")]))
    found = {r.table_name: tuple(r)[1:] for r in reconcile.compare_model_with_feed(feed, m).collect()}
    assert found["department"] == ("department_name", 3, 1, 1, 1) and found["category"] == ("category_name", 0, 0, 0, 0)

"""The model rebuilt from archived exports, and alerts for stalled orders, on small made-up archives."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from supplyline import schema
from supplyline.model import read_table
from supplyline.operators.conform import clean_lines
from supplyline.plans import rebuild

from conftest import as_bag, table_dir
from test_exports_by_hand import raw_lines


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_each_archived_day_is_logged_as_a_nightly_load(spark):
    archive = raw_lines(spark, "source_seq export_date order_id order_status department_id order_item_id order_item_quantity", [
        ("1", "2018-01-01", "o1", "PENDING", "1", "i1", "1"), ("2", "2018-01-01", "o1", "PENDING", "2", "i2", "1"),
        ("3", "2018-01-01", "o2", "PENDING", "1", None, "1"),
        ("4", "2018-01-02", "o1", "PENDING", "3", "i1", "1"),  # only the department of the line differs
        ("5", "2018-01-02", "o2", None, "1", "i3", "1"),       # the status is lost: a change
        ("6", "2018-01-03", "o1", "CLOSED", "1", "i1", "abc"),  # made-up fault: the whole line is quarantined
        ("7", "2018-01-04", "o1", "CLOSED", "1", "i1", "2"), ("8", "2018-01-04", "o3", "CLOSED", "1", "i4", "1")],
        archive=True)
    log = rebuild.rebuild_model_from_archive(archive, "rebuilt_by_hand")
    found = {(str(r.export_date)[-2:], r.table_name): (r.inserted, r.changed, r.unchanged, r.rows_after) for r in log.collect()}
    assert len(found) == 4 * 7
    assert [found[d, "orders"] for d in ("01", "02", "03", "04")] == [(2, 0, 0, 2), (0, 1, 1, 2), (0, 0, 0, 2), (1, 1, 0, 3)]
    assert [found[d, "order_item"] for d in ("01", "02", "03", "04")] == [(2, 0, 0, 2), (1, 0, 1, 3), (0, 0, 0, 3), (1, 1, 0, 4)]
    assert [found[d, "department"] for d in ("01", "02", "03", "04")] == [(2, 0, 0, 2), (1, 0, 1, 3), (0, 0, 0, 3), (0, 0, 1, 3)]
    assert found["04", "customer"] == (0, 0, 0, 0)
    orders = spark.table("rebuilt_by_hand.orders").select("order_id", "order_status", "department_id").collect()
    assert as_bag(orders) == as_bag([("o1", "CLOSED", 1), ("o2", None, 1), ("o3", "CLOSED", 1)])
    assert [tuple(r) for r in spark.table("rebuilt_by_hand.quarantine").collect()] == [(6, "order_item_quantity", "abc", "bad_value")]


def test_the_log_equals_loads_done_one_day_after_another(spark, data_dir):
    archive = read_table(spark, table_dir(data_dir, "sf0.001"), "feed_archive")
    log = rebuild.rebuild_model_from_archive(archive, "rebuilt_in_turn")
    found = {(r.export_date, r.table_name): (r.inserted, r.changed, r.unchanged, r.rows_after) for r in log.collect()}
    again = rebuild.rebuild_model_from_archive(archive, "rebuilt_in_turn")
    assert found == {(r.export_date, r.table_name): (r.inserted, r.changed, r.unchanged, r.rows_after) for r in again.collect()}
    dates = {r.source_seq: r.export_date for r in archive.select("source_seq", "export_date").collect()}
    lines = sorted(clean_lines(archive).collect(), key=lambda r: r.source_seq)
    vary = {"order_profit_per_order", "benefit_per_order", "department_id"}
    for name, spec in schema.SPLIT_TABLES.items():
        ignored = vary if name in ("orders", "orders_processing") else set()
        table: dict = {}
        for date in sorted(set(dates.values())):
            latest = {r[spec.source_of(spec.key)]: {c: r[spec.source_of(c)] for c in spec.names} for r in lines
                      if dates[r.source_seq] == date and r[spec.source_of(spec.key)] is not None}
            stored = [k for k in latest if k in table]
            same = [k for k in stored if all(latest[k][c] == table[k][c] for c in spec.names if c not in ignored)]
            table |= latest
            assert found[date, name] == (len(latest) - len(stored), len(stored) - len(same), len(same), len(table)), (date, name)
        assert as_bag(spark.table(f"rebuilt_in_turn.{name}").collect()) == as_bag([tuple(r.values()) for r in table.values()])


ARRIVALS = [  # one list per day's file: order_id, order_status
    ("2018-01-01", [("a", "PENDING"), ("b", "PENDING"), ("c", "COMPLETE"), (None, "PENDING"), ("d", None)]),
    ("2018-01-05", [("a", "PENDING"), ("b", "ON_HOLD")]),
    ("2018-01-08", [("e", "PENDING")]),                       # a has waited for seven days, without a line today
    ("2018-01-10", [("a", None), ("c", "PENDING")]),
    ("2018-01-12", [("a", "PROCESSING"), ("b", "COMPLETE"), ("b", "ON_HOLD")]),
]

"""Jobs run twice or stopped, files with faults, and ranks beyond one sample of the range bounds."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from supplyline.model import load_model, read_feed
from supplyline.operators import cascade
from supplyline.operators.ranking import running_total
from supplyline.plans import jobs
from supplyline.session import shared_dir

from conftest import table_dir


@pytest.fixture(scope="module")
def folder(data_dir):
    return table_dir(data_dir, "sf0.001")


def test_ranks_of_many_rows_have_no_gap(spark):
    n = 200_000
    rows = spark.range(n).select("id", (F.xxhash64("id") % 1000).alias("value"))
    ranked = running_total(rows, [F.col("value").desc(), F.col("id")], "value")
    found = ranked.agg(F.count_distinct("_rank"), F.min("_rank"), F.max("_rank"), F.max_by("_running", "_rank"), F.sum("value")).first()
    assert tuple(found[:3]) == (n, 1, n) and found[3] == found[4]


def write_csv(rows, target):
    rows.coalesce(1).write.option("header", "true").option("escape", '"').option("encoding", "ISO-8859-1").csv(target)


def test_inserted_rows_have_keys_the_model_lacked(spark, folder):
    feed, model = read_feed(spark, folder), load_model(spark, folder)
    model_dir = jobs.copy_model(model, tempfile.mkdtemp(prefix="insert-"))
    counts = {r.table_name: r for r in jobs.insert_feed_new_keys(feed, model_dir).collect()}
    orders = load_model(spark, model_dir).order_header
    new = jobs.conform.clean_lines(feed).select("order_id").distinct().join(model.order_header, "order_id", "left_anti").where(
        "order_id is not null").count()
    assert counts["order_header"].rows_inserted == new > 0
    assert orders.count() == orders.select("order_id").distinct().count() == model.order_header.count() + new
    assert all(r.rows_inserted == 0 for r in jobs.insert_feed_new_keys(feed, model_dir).collect())


def test_an_old_key_maps_to_one_new_key(spark, folder):
    model = load_model(spark, folder)
    old = model.customer_profile.first().customer_id
    with pytest.raises(cascade.KeyMappingError, match="repeated_old"):
        cascade.cascade_update_keys(model, "customer_profile", [(old, "new-1"), (old, "new-2")])


@pytest.mark.parametrize("master, setting, given, expected", [
    ("spark://host:7077", "/shared/a", None, "/shared/a"), ("spark://host:7077", None, "/shared/b", "/shared/b"),
    ("local[4]", None, None, "supplyline-"), ("spark://host:7077", None, None, None), ("local-cluster[2,1,1024]", None, None, None)])
def test_scratch_folder_of_a_cluster_is_shared(master, setting, given, expected):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: given, setCheckpointDir=lambda path: None)
    session = SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": setting})
    if expected:
        assert expected in shared_dir(session)
    else:
        with pytest.raises(RuntimeError):
            shared_dir(session)

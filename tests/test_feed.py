"""Feed typing, profiles and splits against brute-force pandas versions of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.model import read_feed
from supplyline.operators import conform, profiling, splits

from conftest import as_bag, table_dir
from test_exports_by_hand import raw_lines


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return read_feed(spark, table_dir(data_dir, "odd"))


@pytest.fixture(scope="module")
def feed_pd(feed):
    return feed.toPandas()


def test_clean_lines_and_rejects_partition_the_feed(feed):
    clean = conform.conform_feed_types(feed).select("source_seq")
    rejected = conform.feed_type_rejects(feed).select("source_seq").distinct()
    assert clean.count() + rejected.count() == feed.count()
    assert clean.join(rejected, "source_seq").count() == 0


def test_rejects_name_the_failing_cells(feed):
    rejects = conform.feed_type_rejects(feed).collect()
    assert rejects, "the odd tables carry unconvertible cells"
    for r in rejects:
        assert r.reason in ("bad_value", "too_long")
        if r.reason == "too_long":
            assert len(r.raw_value) > 255
    reasons = {(r.column_name, r.raw_value) for r in rejects}
    assert ("order_item_quantity", "abc") in reasons


def test_conformed_types_follow_the_schema(feed):
    got = {f.name: f.dataType.simpleString() for f in conform.conform_feed_types(feed).schema.fields}
    assert got == {n: schema.SPARK_TYPES[k] for n, k in schema.FEED_COLUMNS}


def test_dates_keep_the_calendar_day(spark):
    # Made-up timestamps in the export layouts, plus an impossible day.
    rows = [(1, "8/2/2017 23:59", "2017-08-03 00:00:00"), (2, "2/30/2018 2:56", "2018-03-01"), (3, None, "x")]
    df = spark.createDataFrame(rows, "source_seq long, order_date string, shipping_date string")
    got = [tuple(r) for r in conform.normalize_feed_dates(df).orderBy("source_seq").collect()]
    import datetime as dt
    assert got == [(1, dt.date(2017, 8, 2), dt.date(2017, 8, 3)), (2, None, dt.date(2018, 3, 1)), (3, None, None)]


@pytest.mark.parametrize("split,spec", list(schema.SPLIT_TABLES.items()))
def test_split_keeps_first_clean_line_per_key(feed, split, spec):
    clean = conform.conform_feed_types(feed)
    got = splits.split_table(clean, spec)
    pdf = clean.toPandas()
    source = {c: spec.source_of(c) for c in spec.names}
    key = source[spec.key]
    first = pdf[pdf[key].notna()].sort_values("source_seq").drop_duplicates(key, keep="first")
    expected = first[[source[c] for c in spec.names]]
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in expected.itertuples(index=False)]
    assert as_bag(got.collect()) == as_bag(rows)


def test_split_is_stable_under_repartitioning(feed):
    clean = conform.conform_feed_types(feed)
    a = splits.split_table(clean, schema.CUSTOMER).collect()
    b = splits.split_table(clean.repartition(13, "order_id"), schema.CUSTOMER).collect()
    assert as_bag(a) == as_bag(b)


def test_key_rejects_account_for_every_clean_line(feed):
    clean = conform.conform_feed_types(feed)
    rejects = splits.key_rejects(clean)
    for name, spec in schema.SPLIT_TABLES.items():
        key = spec.source_of(spec.key)
        with_key = clean.where(F.col(key).isNotNull()).count()
        kept = splits.split_table(clean, spec).count()
        assert rejects.where(F.col("table_name") == name).count() == with_key - kept


def test_key_rejects_broadcast_no_keys(spark, tmp_path):
    raw_lines(spark, "source_seq order_id", [("1", "a"), ("2", "a"), ("3", "b")]).write.parquet(f"{tmp_path}/raw")
    # Nearly every line can have a key of its own, too many for one machine's memory.
    plan = splits.primary_key_rejects(spark.read.parquet(f"{tmp_path}/raw"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_profiles_match_pandas(feed, feed_pd):
    profile = {r.column_name: r for r in profiling.profile_feed_columns(feed).collect()}
    assert [profile[n].position for n in schema.FEED_NAMES] == list(range(1, len(schema.FEED_NAMES) + 1))
    quality = {r.column_name: r for r in profiling.feed_quality_report(feed).collect()}
    for name in schema.FEED_NAMES:
        assert profile[name].null_count == int(feed_pd[name].isna().sum())
        assert quality[name].null_count == int(feed_pd[name].isna().sum())
        assert quality[name].distinct_count == int(feed_pd[name].dropna().nunique())
        assert quality[name].row_count == len(feed_pd)


def test_null_mask_flags_exactly_the_nulls(feed, feed_pd):
    mask = profiling.feed_null_mask(feed).toPandas().set_index("source_seq").sort_index()
    expected = feed_pd.set_index("source_seq").sort_index().isna()
    assert (mask[expected.columns].values == expected.values).all()


def test_publish_writes_the_splits_and_reruns_the_same(spark, feed):
    from supplyline.plans import jobs

    first = {r.table_name: tuple(r) for r in jobs.publish_model_from_feed(feed, "supply_publish_test").collect()}
    clean = conform.conform_feed_types(feed)
    for name, spec in schema.SPLIT_TABLES.items():
        table = spark.table(f"supply_publish_test.{name}")
        assert as_bag(table.collect()) == as_bag(splits.split_table(clean, spec).collect())
        key = spec.source_of(spec.key)
        with_key = clean.where(F.col(key).isNotNull()).count()
        assert first[name][1:] == (table.count(), with_key - table.count(), clean.count() - with_key)
    quarantined = spark.table("supply_publish_test.quarantine")
    assert as_bag(quarantined.collect()) == as_bag(conform.feed_type_rejects(feed).collect())
    again = {r.table_name: tuple(r) for r in jobs.publish_model_from_feed(feed, "supply_publish_test").collect()}
    assert again == first

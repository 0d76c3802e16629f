"""Integrity checks, feed profiles and frequent products against their DuckDB statements."""

from __future__ import annotations

import pytest

from supplyline.model import load_model, read_feed
from supplyline.operators import approx, integrity, profiling

from conftest import as_bag, duck, table_dir

MODEL_CHECKS = {
    "check_not_null": (integrity.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    "check_foreign_keys": (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "model_integrity_summary": (integrity.model_integrity_summary, integrity.MODEL_INTEGRITY_SUMMARY_SQL),
    "approx_frequent_products": (approx.approx_frequent_products, approx.APPROX_FREQUENT_PRODUCTS_SQL),
}
FEED_CHECKS = {
    "profile_feed_columns": (profiling.profile_feed_columns, profiling.PROFILE_FEED_COLUMNS_SQL),
    "feed_null_mask": (profiling.feed_null_mask, profiling.FEED_NULL_MASK_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return table_dir(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(MODEL_CHECKS))
def test_model_check_matches_duckdb_statement(spark, folder, name):
    build, sql = MODEL_CHECKS[name]
    assert as_bag(build(load_model(spark, folder)).collect()) == as_bag(duck(folder).sql(sql).fetchall())


@pytest.mark.parametrize("name", sorted(FEED_CHECKS))
def test_feed_profile_matches_duckdb_statement(spark, folder, name):
    build, sql = FEED_CHECKS[name]
    assert as_bag(build(read_feed(spark, folder)).collect()) == as_bag(duck(folder).sql(sql).fetchall())

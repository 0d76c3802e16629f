"""Held-out accuracy of the risk model, sanity of clusters and forecasts, and sketch error bounds against
exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from supplyline.model import load_model
from supplyline.operators import approx
from supplyline.plans import learning

from conftest import table_dir


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return load_model(spark, table_dir(data_dir, "sf0.01"))


def test_late_risk_model_ranks_held_out_orders(spark, model, tmp_path):
    scored = learning.late_delivery_risk_classifier(model, model_path=str(tmp_path / "risk"))
    labels = learning.late_risk_rows(model).select("order_id", "label")
    joined = scored.join(labels, "order_id")
    assert joined.count() == scored.count() > 0
    assert scored.where(learning.is_held_out("order_id")).count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_risk_score", labelCol="label").evaluate(joined)
    assert auc >= 0.68
    assert scored.where((F.col("late_risk_score") < 0) | (F.col("late_risk_score") > 1)).count() == 0


def test_rfm_clusters_cover_every_ordering_customer(model):
    clusters = learning.customer_rfm_clusters(model, k=4)
    assert clusters.count() == learning.rfm_features(model).count()
    assert clusters.select("cluster").distinct().count() == 4


def test_forecast_is_non_negative_and_after_the_data(model):
    forecast = learning.monthly_demand_forecast(model, horizon=3)
    last = model.order_header.agg(F.max(F.date_format("order_date", "yyyy-MM"))).first()[0]
    rows = forecast.collect()
    assert rows and all(r.forecast_units >= 0 and r.month > last for r in rows)


def test_distinct_customer_estimates_within_five_percent(model):
    got = {(r.market_location, r.month): r.distinct_customers
           for r in approx.approx_distinct_customers_by_market_month(model).collect()}
    exact = (model.order_header.groupBy("market_location", F.date_format("order_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("order_customer_id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.market_location, r.month)] - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_of_rank(model):
    got = {r.shipping_mode: r for r in approx.approx_shipping_days_quantiles(model).collect()}
    for mode, values in model.orders_processing.where(F.col("real_shipping_days").isNotNull()).groupBy(
            "shipping_mode").agg(F.sort_array(F.collect_list("real_shipping_days")).alias("v")).collect():
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[mode], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks), (mode, name)


def test_frequent_products_are_exactly_the_one_percent_products(model):
    got = {r.product_card_id: r.estimated_lines for r in approx.approx_frequent_products(model).collect()}
    total = model.order_item.count()
    counts = model.order_item.where(F.col("product_card_id").isNotNull()).groupBy("product_card_id").count()
    for r in counts.collect():
        if r["count"] >= 0.01 * total:
            assert abs(got[r.product_card_id] - r["count"]) <= 0.02 * r["count"]
        elif r["count"] < 0.009 * total:
            assert r.product_card_id not in got

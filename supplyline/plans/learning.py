"""Customer segmentation, late-delivery risk scoring and demand forecasting on the model tables.

Features are built with DataFrame aggregates; models are Spark ML estimators trained on executors
(k-means|| initialisation, distributed logistic regression), and the forecast is closed-form least squares
computed from per-category sums, so no step collects rows to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.functions import measures as M
from supplyline.model import Model, report
from supplyline.operators.ranking import equal_groups
from supplyline.plans.inventory import product_categories
from supplyline.session import work_dir


def rfm_features(m: Model) -> DataFrame:
    """Per ordering customer: days since the last order (to the latest order date of the data), distinct
    orders and the sales of their lines."""
    as_of = m.order_header.agg(F.max("order_date")).scalar()
    line_sales = m.order_item.groupBy("order_id").agg(F.sum("sales").alias("order_sales"))
    per_customer = (m.order_header.select("order_id", "order_customer_id", "order_date")
                    .join(line_sales, "order_id", "left")
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
                         F.coalesce(M.money_sum("order_sales"), F.lit(0).cast("decimal(38,2)")).alias("monetary")))
    return (per_customer.join(m.customer_profile.select("customer_id"), "customer_id")
            .select("customer_id", F.datediff(F.lit(as_of), "_last").alias("recency_days"), "frequency",
                    "monetary"))


@report
def customer_rfm_clusters(m: Model, k: int = 4, seed: int = 17, max_iter: int = 40) -> DataFrame:
    """Customers grouped by recency, frequency and sales value with k-means (refined iteratively).

    Features are log-scaled and standardised so no single measure dominates the distance.
    """
    features = rfm_features(m)
    logged = features.select(
        "*", F.log1p(F.coalesce("recency_days", F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("customer_id", "recency_days", "frequency", "monetary",
                                          F.col("cluster").cast("int").alias("cluster"))


CATEGORICAL_FEATURES = ("shipping_mode", "transaction_type", "market_location", "order_region", "order_country",
                        "order_status", "department")
NUMERIC_FEATURES = ("scheduled_shipment_days", "order_month", "order_weekday")
# Category value standing for a missing attribute.
MISSING = "(missing)"


def late_risk_rows(m: Model) -> DataFrame:
    """Orders with a risk flag and the attributes known when the order is placed (never the real shipping
    days, delivery status or shipping date)."""
    op = m.orders_processing.where(F.col("late_delivery_risk").isNotNull()).select(
        "order_id", "shipping_mode", "transaction_type", "order_status", "scheduled_shipment_days",
        F.col("late_delivery_risk").cast("double").alias("label"))
    o = m.order_header.select("order_id", "market_location", "order_region", "order_country",
                              F.col("department_id").cast("string").alias("department"),
                              F.month("order_date").cast("double").alias("order_month"),
                              F.dayofweek("order_date").cast("double").alias("order_weekday"))
    return op.join(o, "order_id")


def is_held_out(order_id) -> F.Column:
    """Orders whose numeric id is divisible by five are scored; the rest train the model."""
    return (F.col(order_id).try_cast("bigint") % 5) == 0


def fit_late_risk(training: DataFrame) -> PipelineModel:
    indexed = [f"_{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"_{c}_vec" for c in CATEGORICAL_FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(NUMERIC_FEATURES), outputCol="_features", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    filled = training.fillna(0, subset=list(NUMERIC_FEATURES)).fillna(MISSING, subset=list(CATEGORICAL_FEATURES))
    return pipeline.fit(filled)


def score_late_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    filled = rows.fillna(0, subset=list(NUMERIC_FEATURES)).fillna(MISSING, subset=list(CATEGORICAL_FEATURES))
    score = vector_to_array("probability")[1]
    return model.transform(filled).select("order_id", score.alias("late_risk_score"),
                                          (score >= 0.5).alias("predicted_late"), (F.col("label") == 1).alias("flagged_late"))


def score_held_out(m: Model, model_path: str) -> DataFrame:
    """Fit the late-risk model on the training orders, store it at ``model_path`` and score the other orders with it."""
    rows = late_risk_rows(m)
    fit_late_risk(rows.where(~is_held_out("order_id"))).write().overwrite().save(model_path)
    return score_late_risk(PipelineModel.load(model_path), rows.where(is_held_out("order_id")))


@report
def late_delivery_risk_classifier(m: Model, model_path: str | None = None) -> DataFrame:
    """Learn the late-delivery risk flag from order-time attributes on the training orders, store the
    fitted pipeline at ``model_path`` and score the held-out orders (late_risk_score in [0, 1])."""
    return score_held_out(m, model_path or work_dir(m.spark, "late_risk_model")).drop("flagged_late")


@report
def late_risk_calibration(m: Model, groups: int = 10) -> DataFrame:
    """How often orders turn out late where the late-risk model expects it little or much.

    The held-out orders, sorted by score and then order id, are cut into ``groups`` of equal size (``decile`` 1 has the
    lowest scores). Each row has the group's orders, their mean score and how many of them were flagged late.
    """
    scored = score_held_out(m, work_dir(m.spark, f"late_risk_model-{uuid.uuid4().hex}"))
    cut = equal_groups(scored, [F.col("late_risk_score").asc(), F.col("order_id").asc()], groups, "decile")
    # Decimals add up exactly, so the mean of a group with higher scores is never the smaller one.
    score = F.col("late_risk_score").cast("decimal(20,18)")
    late, orders = M.count_where(F.col("flagged_late")), F.count(F.lit(1))
    return cut.groupBy("decile").agg(orders.alias("orders"), F.avg(score).cast("double").alias("mean_score"),
                                     late.alias("flagged_late"), (late / orders).alias("late_share"))


@report
def monthly_demand_forecast(m: Model, horizon: int = 3) -> DataFrame:
    """Units per category for the ``horizon`` months after the data ends: a least-squares trend over the
    category's monthly history times its month-of-year seasonal factor, never below zero."""
    monthly = (m.order_item.select("order_id", "product_card_id", "order_item_quantity")
               .join(m.order_header.select("order_id", F.trunc("order_date", "month").alias("month")), "order_id")
               .where(F.col("month").isNotNull())
               .join(product_categories(m).select("product_card_id", "category_name"), "product_card_id")
               .groupBy("category_name", "month").agg(F.sum("order_item_quantity").cast("double").alias("units")))
    start = monthly.agg(F.min("month")).scalar()
    last = monthly.agg(F.max("month")).scalar()
    series = monthly.withColumn("t", F.months_between("month", start).cast("double"))
    fit = series.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("units")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.select("category_name", "n", slope.alias("slope"),
                     ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"),
                     (F.col("sy") / F.col("n")).alias("mean_units"))
    seasonal = (series.groupBy("category_name", F.month("month").alias("moy")).agg(F.avg("units").alias("moy_units"))
                .join(fit.select("category_name", "mean_units"), "category_name")
                .select("category_name", "moy",
                        F.when(F.col("mean_units") > 0, F.col("moy_units") / F.col("mean_units")).alias("factor")))
    future = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).withColumn(
        "month", F.add_months(F.lit(last), F.col("step")))
    future = future.withColumn("t", F.months_between("month", F.lit(start)).cast("double"))
    seasonal = seasonal.withColumnRenamed("category_name", "_category")
    return (future.join(seasonal, (F.col("category_name") == F.col("_category"))
                        & (F.month("month") == F.col("moy")), "left")
            .select("category_name", M.year_month("month").alias("month"),
                    F.round(F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("t"))
                                       * F.coalesce(F.col("factor"), F.lit(1.0))), 2).alias("forecast_units"),
                    F.round("slope", 4).alias("trend_per_month"), F.col("n").alias("history_months")))

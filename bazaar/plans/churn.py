"""Churn model: which customers are about to stop buying.

Learns from windows that lie inside the known period: the orders before a month
describe a customer, the six months from there on say whether they bought again.
A customer's history becomes a few small whole numbers. Customers with equal
numbers are counted together before the fit, so the training table is bounded
however many customers there are, and its fixed order makes the fit repeatable.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import materialize, scratch_path
from bazaar.sources.tables import tidy_orders

log = logging.getLogger(__name__)

CUTOFF_MONTH = "2024-07"
WINDOW = 6  # months without an order that make a churned customer
WINDOWS = 3  # windows to learn from, counted back from the cutoff
FEATURES = ("idle", "recent", "orders", "age")


def _month(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def monthly_activity(orders: DataFrame, cutoff: str = CUTOFF_MONTH) -> DataFrame:
    """(customer_id, month, n) of the orders before ``cutoff``, months as running numbers."""
    known = orders.where((F.col("order_month") < cutoff) & F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", _month(F.col("order_month")).alias("month")).agg(F.count(F.lit(1)).alias("n"))


def histories(activity: DataFrame, start: int) -> DataFrame:
    """Each customer's orders before month ``start`` in a few small numbers.

    idle: months since the last order; recent: orders of the last year; orders:
    all orders, by doublings; age: quarters since the first order.
    """
    before = activity.where(F.col("month") < start)
    return before.groupBy("customer_id").agg(
        F.least(start - F.max("month"), F.lit(36)).cast("double").alias("idle"),
        F.least(F.coalesce(F.sum(F.when(F.col("month") >= start - 12, F.col("n"))), F.lit(0)), F.lit(12)).cast("double").alias("recent"),
        F.least(F.floor(2 * F.log2(F.sum("n").cast("double"))), F.lit(20)).cast("double").alias("orders"),
        F.least(F.floor((start - F.min("month")) / 3), F.lit(20)).cast("double").alias("age"),
    )


def training_table(activity: DataFrame, end: int) -> DataFrame:
    """(features, label, customers): past histories and whether no order followed in the window after."""
    parts = []
    for k in range(1, WINDOWS + 1):
        start = end - k * WINDOW
        later = activity.where((F.col("month") >= start) & (F.col("month") < start + WINDOW)).select("customer_id").distinct().withColumn("_back", F.lit(True))
        parts.append(histories(activity, start).join(later, "customer_id", "left").select(*FEATURES, F.col("_back").isNull().cast("double").alias("label")))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("customers"))


def churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="plain"),
            PolynomialExpansion(degree=2, inputCol="plain", outputCol="squares"),
            StandardScaler(inputCol="squares", outputCol="features", withMean=True),
            LogisticRegression(weightCol="customers", maxIter=100, regParam=0.001),
        ]
    )


def _end(cutoff: str) -> int:
    return int(cutoff[:4]) * 12 + int(cutoff[5:7])


def fit_churn_model(activity: DataFrame, cutoff: str = CUTOFF_MONTH) -> PipelineModel | None:
    """The fitted model; None where the past knows only churned customers, or only others."""
    table = materialize(training_table(activity, _end(cutoff)).coalesce(1).sortWithinPartitions(*FEATURES, "label"), "churn-training")
    if table.select("label").distinct().count() < 2:
        return None
    return churn_pipeline().fit(table.coalesce(1))


def score_churn(model: PipelineModel | None, activity: DataFrame, cutoff: str = CUTOFF_MONTH) -> DataFrame:
    """(customer_id, p_churn) for every customer with an order before ``cutoff``; without a model, idle months decide."""
    known = histories(activity, _end(cutoff))
    if model is None:
        return known.select("customer_id", (F.col("idle") / 36).alias("p_churn"))
    return model.transform(known).select("customer_id", vector_to_array("probability")[1].alias("p_churn"))


def customer_churn_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the model, then score every known customer with it as saved.

    Without a ``model_path`` the model lies in a new folder under the checkpoint folder, which is logged.
    """
    activity = materialize(monthly_activity(tidy_orders(spark, data_dir)), "monthly-activity")
    model = fit_churn_model(activity)
    if model is not None:
        path = model_path or scratch_path(spark, "churn-model")
        model.write().save(path)
        log.info("churn model saved in %s", path)
        model = PipelineModel.load(path)
    return score_churn(model, activity)

"""Return-risk model: learn from past orders which orders come back.

A Spark ML pipeline (label indexing, one-hot encoding, feature assembly and
logistic regression) is fitted on orders before a cut-off month and scores
the later orders. Training runs as distributed gradient steps over the
training rows; scoring is a narrow transformation. The fitted pipeline is
saved so later batches can be scored without refitting.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_path
from bazaar.sources.tables import tidy_orders

log = logging.getLogger(__name__)

CUTOFF_MONTH = "2024-07"
CATEGORICAL_FEATURES = ("channel", "customer_tier", "product_category", "payment_method", "gender", "city", "age_group")
NUMERIC_FEATURES = ("age", "quantity", "unit_price", "discount_pct", "rating", "net_amount")


def return_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="numeric", handleInvalid="keep"),
            StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=[*onehot, "numeric_scaled"], outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01, elasticNetParam=0.0),
        ]
    )


def _prepared(df: DataFrame) -> DataFrame:
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    return df.select("order_id", "order_month", "returned", *CATEGORICAL_FEATURES, *numeric)


def fit_return_model(orders: DataFrame, cutoff: str = CUTOFF_MONTH) -> PipelineModel:
    train = _prepared(orders).where((F.col("order_month") < cutoff) & F.col("returned").isNotNull())
    return return_pipeline().fit(train.withColumn("label", F.col("returned").cast("double")))


def score_returns(model: PipelineModel, orders: DataFrame, cutoff: str = CUTOFF_MONTH) -> DataFrame:
    """(order_id, p_return) for orders of the cut-off month or later."""
    scored = model.transform(_prepared(orders).where(F.col("order_month") >= cutoff).drop("returned"))
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_return"))


def save_return_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit on the orders of ``data_dir`` and save the model in ``path``, a new folder."""
    fit_return_model(tidy_orders(spark, data_dir)).write().save(path)


def score_with_saved_model(orders: DataFrame, path: str, cutoff: str = CUTOFF_MONTH) -> DataFrame:
    """(order_id, p_return) by the model that ``save_return_model`` wrote to ``path``."""
    return score_returns(PipelineModel.load(path), orders, cutoff)


def return_risk_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the model, then score recent orders with it as saved.

    Without a ``model_path`` the model lies in a new folder under the checkpoint folder, which is logged.
    """
    path = model_path or scratch_path(spark, "return-risk-model")
    save_return_model(spark, data_dir, path)
    log.info("return-risk model saved in %s", path)
    return score_with_saved_model(tidy_orders(spark, data_dir), path)

"""Approximate statistics for tables too large for exact answers.

Both use mergeable sketches inside ordinary aggregates, so they take one
pass, combine map-side and do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.tables import tidy_orders

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def approximate_quantiles(df: DataFrame, value: str, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, value): an observed value whose rank is within n / accuracy of q n."""
    est = df.agg(F.percentile_approx(value, list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate_quantiles(tidy_orders(spark, data_dir), "net_amount")


def approximate_distinct(df: DataFrame, group: str, key: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("customers_estimate")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate_distinct(tidy_orders(spark, data_dir), "order_month", "customer_id")

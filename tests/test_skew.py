"""Skew-aware joins give the same rows whichever path the size checks choose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar.operators.impute import fill_by_group, fill_by_table, group_statistics
from bazaar.operators.joins import keyed_stats_join


@pytest.fixture
def skewed(spark):
    """One customer holds a third of the lines; some lines have no customer."""
    n = 3000
    df = spark.range(n).select(
        F.col("id").alias("_seq"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 17 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 97).cast("string")))
        .alias("customer_id"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 11).cast("double")).alias("age"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c")), (F.col("id") % 3 + 1).cast("int"))).alias("tier"),
    )
    return df


def _run(spark, df, broadcast_rows: int, hot_rows: int):
    spark.conf.set("spark.bazaar.broadcastRows", str(broadcast_rows))
    spark.conf.set("spark.bazaar.hotKeyRows", str(hot_rows))
    try:
        out = fill_by_group(df, "customer_id", modes=["tier"], medians=["age"])
        return sorted(tuple(r) for r in out.collect())
    finally:
        spark.conf.unset("spark.bazaar.broadcastRows")
        spark.conf.unset("spark.bazaar.hotKeyRows")


def test_all_join_paths_agree(spark, skewed):
    broadcast = _run(spark, skewed, 1_000_000, 1_000_000)
    hot_split = _run(spark, skewed, 5, 500)
    shuffle_only = _run(spark, skewed, 0, 0)
    assert broadcast == hot_split == shuffle_only
    assert len(broadcast) == skewed.count()


def test_hot_keys_take_the_broadcast_side(spark, skewed):
    stats = group_statistics(skewed, "customer_id", ["tier"], ["age"])
    spark.conf.set("spark.bazaar.broadcastRows", "5")
    spark.conf.set("spark.bazaar.hotKeyRows", "500")
    try:
        joined = keyed_stats_join(skewed, stats, "customer_id", "_rows")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.bazaar.broadcastRows")
        spark.conf.unset("spark.bazaar.hotKeyRows")
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert joined.count() == skewed.count()


def test_ordinary_keys_are_counted_where_their_rows_meet(spark, skewed):
    """Value counts are larger than the rows behind them, so rows move and not counts."""
    plan = group_statistics(skewed, "customer_id", ["tier"], ["age"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_COL" in plan


def test_table_fills_read_their_source_once(spark, skewed, tmp_path):
    skewed.write.parquet(f"{tmp_path}/lines")
    filled = fill_by_table(spark.read.parquet(f"{tmp_path}/lines"), modes=["tier"], medians=["age"])
    assert not [f for f in filled.inputFiles() if str(tmp_path) in f]
    assert filled.where("tier IS NULL OR age IS NULL").count() == 0

"""Shared buyers against the SQL twin, with every way of counting them in use."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from bazaar.plans import recommendations
from folders import data_dir
from oracle import compare, duck


@pytest.mark.parametrize("broad_basket", [0, 12, 1000])
def test_broad_and_narrow_baskets_count_alike(spark, tmp_path, monkeypatch, broad_basket):
    monkeypatch.setattr(recommendations, "SLICE", 7)
    rng = random.Random(1)
    products = [f"p{i:02d}" for i in range(40)] + ["Ätna", None]
    rows = [("everything", p) for p in products] + [("half", p) for p in products[::2]]
    rows += [(f"c{rng.randint(1, 50)}", rng.choice(products[: rng.choice([8, 30, 42])])) for _ in range(250)]
    orders = spark.createDataFrame(rows, "customer_id string, product_name string")
    orders.write.parquet(f"{tmp_path}/orders")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tidy_orders AS SELECT * FROM '{os.path.join(tmp_path, 'orders')}/*.parquet'")
    assert compare(recommendations.also_bought(orders, broad_basket), con, recommendations.PRODUCT_RECOMMENDATIONS_SQL) == []
    assert recommendations.also_bought(orders.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_orders(spark, name):
    folder = data_dir(name)
    assert compare(recommendations.product_recommendations(spark, folder), duck(folder), recommendations.PRODUCT_RECOMMENDATIONS_SQL) == []


def test_tasks_follow_the_pairs(spark, monkeypatch):
    """Pairs outgrow the baskets they come from, so a fixed number of tasks would need ever more memory."""
    monkeypatch.setattr(recommendations, "PAIRS_OF_A_TASK", 50)
    monkeypatch.setattr(recommendations, "materialize", lambda df, _label: df)
    baskets = spark.range(200).selectExpr("concat('c', id % 10) AS customer_id", "id AS product")
    sizes = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    counted = recommendations._pairs_in_baskets(baskets, sizes)
    assert ", 80), REPARTITION_BY_NUM" in counted._jdf.queryExecution().executedPlan().toString()  # 10 baskets of 20 x 20
    assert counted.count() == 10 * 20 * 19

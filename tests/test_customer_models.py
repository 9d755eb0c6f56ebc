"""Segments keep their limits, churn scores find who leaves, and neither depends on row order or later orders."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from bazaar.plans.churn import fit_churn_model, monthly_activity, score_churn
from bazaar.plans.customers import rfm_scores
from bazaar.plans.segments import segment_customers
from bazaar.sources.tables import tidy_orders
from folders import data_dir


def test_segments_keep_their_limits(spark):
    orders = tidy_orders(spark, data_dir("sf0.01"))
    rows = rfm_scores(orders).join(segment_customers(orders), "customer_id").collect()
    x = np.array([[r.recency_days, np.log1p(r.orders), np.log1p(max(r.total_spend, 0))] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    segment = np.array([r.segment for r in rows])
    assert len(rows) == orders.select("customer_id").distinct().count() and set(segment) == {1, 2, 3, 4}
    centres = np.array([x[segment == s].mean(axis=0) for s in range(1, 5)])
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = distance[np.arange(len(x)), segment - 1]
    assert (own > distance.min(axis=1) + 1e-9).mean() <= 0.02
    assert own.sum() <= 0.35 * (x**2).sum()
    spend = [np.mean([r.total_spend for r in rows if r.segment == s]) for s in range(1, 5)]
    assert spend == sorted(spend, reverse=True)
    shuffled = segment_customers(orders.repartition(13, "order_id"))
    assert {tuple(r) for r in shuffled.collect()} == {(r.customer_id, r.segment) for r in rows}


def test_few_customers_give_few_segments(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", day, 5.0), ("b", day, 5.0), ("c", day, 900.0)]
    orders = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, net_amount double")
    assert {tuple(r) for r in segment_customers(orders).collect()} == {("a", 2), ("b", 2), ("c", 1)}
    assert {r.segment for r in segment_customers(orders.where("customer_id <> 'c'")).collect()} == {1}
    assert segment_customers(orders.where("false")).count() == 0


@pytest.fixture(scope="module")
def orders(spark):
    return tidy_orders(spark, data_dir("sf0.1"))


def churn_scores(orders) -> dict[str, float]:
    activity = monthly_activity(orders)
    return {r.customer_id: r.p_churn for r in score_churn(fit_churn_model(activity), activity).collect()}


def test_churn_scores_find_who_leaves(orders):
    scores = churn_scores(orders)
    known = {r.customer_id for r in orders.where("order_month < '2024-07'").select("customer_id").distinct().collect()}
    back = {r.customer_id for r in orders.where("order_month between '2024-07' and '2024-12'").select("customer_id").distinct().collect()}
    assert set(scores) == known
    gone, stayed = (np.array([p for c, p in scores.items() if (c in back) == b]) for b in (False, True))
    auc = np.mean([(gone > p).mean() + (gone == p).mean() / 2 for p in stayed])
    assert min(len(gone), len(stayed)) >= 200 and auc >= 0.66
    assert churn_scores(orders.where("order_month < '2024-07'").repartition(11)) == scores

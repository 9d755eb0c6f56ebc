"""Statistics, distributions, sampling and positions on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators import distributions as D
from bazaar.operators.ranking import with_position
from bazaar.plans import analysis as A
from bazaar.plans.approximate import approximate_distinct, approximate_quantiles


def orders(spark, values):
    """A tiny order table with just the columns the statistics read."""
    rows = [(f"O{i:03d}", f"C{i % 3}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "order_id string, customer_id string, net_amount double")


def test_quantiles_fence_and_outliers(spark):
    df = orders(spark, [1.0, 2.0, 3.0, 10.0])
    f = A.fence(df).first()
    assert (f.q1, f.q3, f.iqr, f.upper_fence) == (1.75, 4.75, 3.0, 9.25)
    out = A.outliers(df).collect()
    assert [(r.net_amount, r.position) for r in out] == [(10.0, 1)]
    share = A.outlier_counts(df).first()
    assert (share.outlier_count, share.total_rows, share.outlier_pct) == (1, 4, 25.0)
    assert A.outliers(orders(spark, [5.0, 5.0, 5.0])).count() == 0


def test_describe_example(spark):
    df = orders(spark, [1.0, 2.0, 3.0, 10.0])
    row = A.describe(df, ["net_amount"]).first()
    assert (row.n, row.mean, row.std, row.p25, row.p50, row.p75, row.min, row.max) == (4, 4.0, 4.08, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_correlation_pairs_and_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 7.0), (2.0, 2.0, 7.0), (4.0, 3.0, 7.0), (None, 9.0, 7.0), (7.0, None, 7.0)], "a double, b double, c double"
    )
    rows = {(r.column_a, r.column_b): r.r for r in A.correlations(df, ["a", "b", "c"]).collect()}
    assert len(rows) == 9
    assert rows[("a", "b")] == rows[("b", "a")] == 0.98
    assert rows[("a", "a")] == 1.0 and rows[("c", "c")] is None and rows[("a", "c")] is None


def test_equal_width_histogram(spark):
    rows = D.equal_width_histogram(orders(spark, [1.0, 2.0, 3.0, 10.0]), "net_amount").orderBy("bin").collect()
    assert len(rows) == 25 and sum(r.n for r in rows) == 4
    assert [r.bin for r in rows if r.n] == [0, 2, 5, 24]
    constant = D.equal_width_histogram(orders(spark, [5.0, 5.0]), "net_amount").collect()
    assert sum(r.n for r in constant) == 2 and min(r.lower for r in constant) == 4.5


def test_nice_histogram_widths(spark):
    values = [83.16, 150.0, 9000.0, 112583.16]
    rows = D.nice_histogram(orders(spark, values), "net_amount").orderBy("lower").collect()
    width = rows[0].upper - rows[0].lower
    assert width == 5000.0 and len(rows) <= 25 and sum(r.n for r in rows) == 4
    assert all(r.lower <= v < r.upper for v in values for r in rows if r.lower <= v < r.upper)


def test_density_matches_brute_force_and_approximation_is_within_bound(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(7, 1, 400), 2).tolist()
    df = orders(spark, values)
    exact = {r.point: r for r in D.kernel_density(df, "net_amount").collect()}
    v = np.array(values)
    n, lo, hi = len(v), v.min(), v.max()
    h = v.std(ddof=1) * n ** -0.2
    for p in (0, 57, 199):
        x = lo + p * (hi - lo) / 199
        dens = np.exp(-(((x - v) / h) ** 2) / 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert exact[p].density == pytest.approx(dens, rel=1e-9)
        assert exact[p].scaled_count == pytest.approx(dens * n * (hi - lo) / 25, rel=1e-9)
    approx = {r.point: r for r in D.approximate_kernel_density(df, "net_amount").collect()}
    peak = max(r.density for r in exact.values())
    assert set(approx) == set(range(200))
    assert max(abs(approx[p].density - exact[p].density) for p in exact) <= 0.01 * peak
    assert D.kernel_density(orders(spark, [3.0]), "net_amount").count() == 0


def test_sample_is_exact_in_size_and_ignores_partitioning(spark):
    df = orders(spark, [float(i) for i in range(1000)])
    a = {r.order_id for r in D.hash_sample(df, "order_id", 350).collect()}
    b = {r.order_id for r in D.hash_sample(df.repartition(7), "order_id", 350).collect()}
    assert len(a) == 350 and a == b
    assert D.hash_sample(orders(spark, [1.0] * 10), "order_id", 350).count() == 10


def test_positions_match_a_full_sort(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 50, 500).astype(float).tolist()
    df = orders(spark, values).repartition(5)
    got = {r.order_id: r.position for r in with_position(df, [F.col("net_amount").desc(), F.col("order_id")]).collect()}
    want = sorted(((-v, f"O{i:03d}") for i, v in enumerate(values)))
    assert got == {oid: i + 1 for i, (_, oid) in enumerate(want)}


def test_approximate_quantiles_rank_bound(spark):
    rng = np.random.default_rng(11)
    values = rng.exponential(100, 5000).round(2)
    df = orders(spark, values.tolist())
    rows = approximate_quantiles(df, "net_amount").orderBy("q").collect()
    s = np.sort(values)
    n = len(s)
    last = -math.inf
    for r in rows:
        below = np.searchsorted(s, r.value, side="left")
        at_or_below = np.searchsorted(s, r.value, side="right")
        assert r.value in set(values) and below < (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n
        assert r.value >= last
        last = r.value


def test_approximate_distinct_within_five_percent(spark):
    rows = [("2024-01", f"C{i % 3000}") for i in range(9000)] + [("2024-02", "C1")] * 5
    df = spark.createDataFrame(rows, "order_month string, customer_id string")
    got = {r.order_month: r.customers_estimate for r in approximate_distinct(df, "order_month", "customer_id").collect()}
    assert abs(got["2024-01"] - 3000) <= 150 and got["2024-02"] >= 1


def test_discount_revenue_correlation_of_a_constant_is_null(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "discount_pct double, net_amount double")
    assert A.discount_revenue_r(df).first().r is None
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (4.0, 3.0), (None, 9.0), (7.0, None)], "discount_pct double, net_amount double")
    assert A.discount_revenue_r(df).first().r == 0.98

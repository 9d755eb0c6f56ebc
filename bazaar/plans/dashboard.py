"""Data behind the dashboard panels: series, distributions and samples.

Charts themselves are drawn elsewhere; these jobs return small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.operators import distributions as D
from bazaar.operators import metrics as M
from bazaar.sources.tables import tidy_orders

SAMPLE_SIZE = 350
SAMPLE_SEED = 42
SCATTER_COLUMNS = ("order_id", "age", "net_amount", "customer_tier", "discount_pct")


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.equal_width_histogram(tidy_orders(spark, data_dir), "net_amount")


def order_value_nice_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.nice_histogram(tidy_orders(spark, data_dir), "net_amount")


def order_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kernel_density(tidy_orders(spark, data_dir), "net_amount")


def approx_order_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approximate_kernel_density(tidy_orders(spark, data_dir), "net_amount")


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable simple random sample of min(350, n) clean orders."""
    return D.hash_sample(tidy_orders(spark, data_dir), "order_id", SAMPLE_SIZE, SAMPLE_SEED).select(*R.CLEAN_COLUMNS)


def order_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_orders(spark, data_dir).select(*SCATTER_COLUMNS)


def panels(df: DataFrame) -> DataFrame:
    """All five panels as one long table (panel, label, x, y, color, discount_pct).

    category_revenue: label and revenue; monthly_trend: month, position and
    revenue; payment_share: method, orders and share percent; order_value:
    histogram bins (x lower edge, y count) and the scaled density curve
    (label 'density'); age_vs_value: the sampled orders' age, net value, tier and discount (null elsewhere).
    """
    cat = M.revenue_by(df, "product_category").select(
        F.lit("category_revenue").alias("panel"), F.col("product_category").alias("label"),
        F.col("position").cast("double").alias("x"), F.col("revenue").alias("y"), F.lit(None).cast("string").alias("color"),
    )
    month = M.revenue_by(df, "order_month", by_label=True).select(
        F.lit("monthly_trend").alias("panel"), F.col("order_month").alias("label"),
        F.col("position").cast("double").alias("x"), F.col("revenue").alias("y"), F.lit(None).cast("string").alias("color"),
    )
    pay = M.counts_by(df, "payment_method").join(M.shares_by(df, "payment_method").drop("position"), "payment_method").select(
        F.lit("payment_share").alias("panel"), F.col("payment_method").alias("label"),
        F.col("orders").cast("double").alias("x"), F.col("share_pct").alias("y"), F.lit(None).cast("string").alias("color"),
    )
    hist = D.equal_width_histogram(df, "net_amount").select(
        F.lit("order_value").alias("panel"), F.concat(F.lit("bin "), F.col("bin").cast("string")).alias("label"),
        F.col("lower").alias("x"), F.col("n").cast("double").alias("y"), F.lit("histogram").alias("color"),
    )
    dens = D.kernel_density(df, "net_amount").select(
        F.lit("order_value").alias("panel"), F.lit("density").alias("label"),
        F.col("x"), F.col("scaled_count").alias("y"), F.lit("density").alias("color"),
    )
    sample = D.hash_sample(df, "order_id", SAMPLE_SIZE, SAMPLE_SEED).select(
        F.lit("age_vs_value").alias("panel"), F.col("order_id").alias("label"),
        F.col("age").cast("double").alias("x"), F.col("net_amount").alias("y"), F.col("customer_tier").alias("color"),
        F.col("discount_pct"),
    )
    return cat.unionByName(month).unionByName(pay).unionByName(hist).unionByName(dens).unionByName(sample, allowMissingColumns=True)


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels(tidy_orders(spark, data_dir))


# SQL twins (DuckDB, over views named like the tables) ---------------------

_BOUNDS_SQL = """SELECT min(net_amount)::DOUBLE AS lo, max(net_amount)::DOUBLE AS hi, count(net_amount) AS n,
  sqrt(CASE WHEN count(net_amount) >= 2 THEN CAST(count(net_amount) * sum(c * c) - sum(c) * sum(c) AS DOUBLE)
       / (CAST(count(net_amount) AS DOUBLE) * CAST(count(net_amount) - 1 AS DOUBLE)) / 10000.0 END) AS s
FROM (SELECT net_amount, CAST(round_even(net_amount * 100.0, 0) AS HUGEINT) AS c FROM tidy_orders)"""

ORDER_VALUE_HISTOGRAM_SQL = f"""
WITH b0 AS ({_BOUNDS_SQL}),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0 WHERE n > 0),
c AS (SELECT CAST(least(floor((t.net_amount - b.lo) / (b.hi - b.lo) * 25.0), 24) AS BIGINT) AS bin, count(*) AS n
      FROM tidy_orders t, b WHERE t.net_amount IS NOT NULL GROUP BY 1),
g AS (SELECT range AS bin FROM range(25))
SELECT g.bin, b.lo + g.bin * ((b.hi - b.lo) / 25.0) AS lower, b.lo + (g.bin + 1) * ((b.hi - b.lo) / 25.0) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
"""

_CANDIDATES = ", ".join(f"{m}.0 * pow(10.0, k0 + ({dk}))" for dk in (-1, 0, 1, 2) for m in (1, 2, 5))

ORDER_VALUE_NICE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT lo, hi FROM ({_BOUNDS_SQL}) WHERE n > 0),
k AS (SELECT lo, hi, floor(log10(greatest((hi - lo) / 25.0, 1e-300))) AS k0 FROM b),
w AS (SELECT lo, hi, CASE WHEN lo = hi THEN 1.0 ELSE
        (SELECT min(c) FROM unnest([{_CANDIDATES}]) AS u(c) WHERE floor(hi / c) - floor(lo / c) + 1 <= 25) END AS w FROM k),
g AS (SELECT w, unnest(generate_series(CAST(floor(lo / w) AS BIGINT), CAST(floor(hi / w) AS BIGINT))) AS j FROM w),
c AS (SELECT CAST(floor(t.net_amount / w.w) AS BIGINT) AS j, count(*) AS n FROM tidy_orders t, w
      WHERE t.net_amount IS NOT NULL GROUP BY 1)
SELECT g.j * g.w AS lower, (g.j + 1) * g.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM g LEFT JOIN c ON g.j = c.j
"""

ORDER_VALUE_DENSITY_SQL = f"""
WITH b AS (SELECT lo, hi, n, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM ({_BOUNDS_SQL})),
bb AS (SELECT * FROM b WHERE n >= 2 AND h > 0),
w AS (SELECT net_amount AS v, CAST(count(*) AS DOUBLE) AS w FROM tidy_orders WHERE net_amount IS NOT NULL GROUP BY 1),
g AS (SELECT range AS point, lo + range * (hi - lo) / 199.0 AS x, h FROM range(200), bb),
k AS (SELECT point, x, sum(w * exp(-(((x - v) / h) * ((x - v) / h)) / 2.0)) AS kk FROM g, w GROUP BY point, x)
SELECT CAST(k.point AS BIGINT) AS point, k.x, k.kk / (CAST(bb.n AS DOUBLE) * bb.h * {D.SQRT_2PI!r}) AS density,
       k.kk / (CAST(bb.n AS DOUBLE) * bb.h * {D.SQRT_2PI!r}) * CAST(bb.n AS DOUBLE) * (bb.hi - bb.lo) / 25.0 AS scaled_count
FROM k, bb
"""

SAMPLE_ORDERS_SQL = f"""
SELECT {", ".join(R.CLEAN_COLUMNS)} FROM tidy_orders ORDER BY md5('{SAMPLE_SEED}:' || order_id), order_id LIMIT {SAMPLE_SIZE}
"""

ORDER_SCATTER_SAMPLE_SQL = f"SELECT {', '.join(SCATTER_COLUMNS)} FROM ({SAMPLE_ORDERS_SQL})"


def write_dashboard_data(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the five panels' data as one small CSV table; returns its path."""
    from bazaar.sources import sinks

    path = f"{out_dir}/dashboard_data"
    sinks.write_small_csv(panels(tidy_orders(spark, data_dir)), path)
    return path

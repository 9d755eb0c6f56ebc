"""Customer and time-series views of the clean orders.

Per-customer work is an aggregate keyed by customer; the bulk-buyer
account is combined map-side like any other key, so its share of rows does
not land in one task. Month-over-month and cohort tables work on already
aggregated (customer, month) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import sql as S
from bazaar.functions.numbers import cents_to_amount, round_even, to_cents
from bazaar.operators import metrics as M
from bazaar.operators.ranking import with_position
from bazaar.session import materialize
from bazaar.sources.tables import tidy_orders


def _month_index(month: Column) -> Column:
    """'yyyy-MM' as a running month number (year * 12 + month - 1)."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def month_over_month(df: DataFrame) -> DataFrame:
    monthly = M.revenue_by(df, "order_month", by_label=True).select("order_month", "revenue")
    cur = monthly.withColumn("_idx", _month_index(F.col("order_month")))
    prev = monthly.select((_month_index(F.col("order_month")) + 1).alias("_idx"), F.col("revenue").alias("prev_revenue"))
    joined = cur.join(prev, "_idx", "left")
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        round_even(F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"), 2),
    )
    return joined.select("order_month", "revenue", "prev_revenue", change.alias("change_pct"))


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_over_month(tidy_orders(spark, data_dir))


def summarize_customers(df: DataFrame) -> DataFrame:
    agg = df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(to_cents("net_amount")).alias("_cents"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("product_category").alias("categories"),
        F.count_if(F.col("returned") == 1).alias("returned_orders"),
    )
    spend = cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0)))
    return agg.select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        spend.alias("total_spend"),
        round_even(spend / F.col("orders").cast("double"), 2).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.col("categories").cast("bigint").alias("categories"),
        F.col("returned_orders").cast("bigint").alias("returned_orders"),
        round_even(F.lit(100.0) * F.col("returned_orders").cast("double") / F.col("orders").cast("double"), 2).alias("return_rate_pct"),
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_customers(tidy_orders(spark, data_dir))


def cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active k months later."""
    earliest = F.min(F.struct(F.col("order_date"), F.col("order_month"))).alias("_first")
    cohorts = df.groupBy("customer_id").agg(earliest).select("customer_id", F.col("_first.order_month").alias("cohort"))
    active = df.select("customer_id", F.col("order_month").alias("_month")).distinct()
    joined = active.join(cohorts, "customer_id")
    months_since = (_month_index(F.col("_month")) - _month_index(F.col("cohort"))).cast("bigint")
    counts = joined.groupBy("cohort", months_since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort")
    pct = round_even(F.lit(100.0) * F.col("active_customers").cast("double") / F.col("cohort_size").cast("double"), 2)
    return out.select(
        "cohort",
        "months_since",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        pct.alias("retention_pct"),
    )


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(tidy_orders(spark, data_dir))


def purchase_intervals(orders: DataFrame) -> DataFrame:
    """One row per order but a customer's first: the order before it and the calendar days between.

    Orders are numbered by customer and time over the whole table and joined
    to their neighbour by number, so one customer's orders spread over many tasks.
    """
    columns = ["customer_id", "order_date", "order_id"]
    placed = with_position(orders.select(*columns, "customer_tier"), [F.col(c) for c in columns])
    before = placed.select(
        (F.col("position") + 1).alias("position"),
        F.col("customer_id").alias("_customer_before"),
        F.col("order_id").alias("previous_order_id"),
        F.col("order_date").alias("_date_before"),
    )
    pairs = placed.join(before, "position").where(F.col("customer_id") == F.col("_customer_before"))
    days = F.datediff(F.to_date("order_date"), F.to_date("_date_before")).cast("bigint")
    return pairs.select("customer_id", "customer_tier", "previous_order_id", "order_id", days.alias("days"))


def summarize_intervals(intervals: DataFrame) -> DataFrame:
    """Number, range, quartiles and mean of the intervals per customer and per tier of the later order.

    Equal intervals are counted first, so a group is never larger than the number of days on record.
    """
    levels = F.array(
        F.struct(F.lit("customer").alias("level"), F.col("customer_id").alias("label")),
        F.struct(F.lit("tier").alias("level"), F.col("customer_tier").alias("label")),
    )
    counts = intervals.select("days", F.inline(levels)).groupBy("level", "label", "days").agg(F.count(F.lit(1)).alias("_n"))
    mean = F.sum(F.col("days") * F.col("_n")).cast("double") / F.sum("_n").cast("double")
    return counts.groupBy("level", "label").agg(
        F.sum("_n").alias("intervals"),
        F.min("days").alias("min_days"),
        *[F.percentile("days", F.lit(q), F.col("_n")).alias(name) for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))],
        F.max("days").alias("max_days"),
        round_even(mean, 2).alias("avg_days"),
    )


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers wait between orders; the single intervals are written as a table on the way."""
    return summarize_intervals(materialize(purchase_intervals(tidy_orders(spark, data_dir)), "purchase-intervals"))


def fifths(df: DataFrame, measure: str, key: str) -> Column:
    """Score from 1 to 5 of a non-null measure: 1 + floor(5 * rows with a smaller value / all rows).

    A score rises at four values only, those at each fifth of the sorted
    rows; they are looked up by position, so equal values score alike.
    """
    rows = df.count()
    ranks = [-(-fifth * rows // 5) for fifth in range(1, 5)]
    placed = with_position(df.select(measure, key), [F.col(measure), F.col(key)])
    at = {r["position"]: r[measure] for r in placed.where(F.col("position").isin(ranks)).collect()}  # four rows at most
    return sum(((F.col(measure) > F.lit(at[r])).cast("bigint") for r in ranks if r in at), F.lit(1).cast("bigint"))


def customer_measures(orders: DataFrame) -> DataFrame:
    """Per customer, written once: orders, spend in cents and freshness (minus the days since the latest order of all)."""
    latest = orders.agg(F.to_date(F.max("order_date")).alias("_latest"))
    customers = orders.groupBy("customer_id").agg(
        F.to_date(F.max("order_date")).alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum(to_cents("net_amount")), F.lit(0)).alias("_cents"),
    )
    days = F.datediff("_latest", "_last").cast("bigint")
    customers = customers.crossJoin(F.broadcast(latest)).select("customer_id", "orders", "_cents", (-days).alias("_freshness"))
    return materialize(customers, "customer-measures")


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer, each scored from 1 (worst) to 5."""
    customers = customer_measures(orders)
    return customers.select(
        "customer_id",
        (-F.col("_freshness")).alias("recency_days"),
        "orders",
        cents_to_amount("_cents").alias("total_spend"),
        fifths(customers, "_freshness", "customer_id").alias("recency_score"),
        fifths(customers, "orders", "customer_id").alias("frequency_score"),
        fifths(customers, "_cents", "customer_id").alias("spend_score"),
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_scores(tidy_orders(spark, data_dir))


# SQL twins (DuckDB, over views named like the tables) ---------------------

_MONTHLY_SQL = f"""SELECT order_month, CAST(coalesce(sum({S.to_cents('net_amount')}), 0) AS DOUBLE) / 100.0 AS revenue,
  CAST(substr(order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(order_month, 6, 2) AS INTEGER) - 1 AS idx
  FROM tidy_orders WHERE order_month IS NOT NULL GROUP BY order_month"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT m.order_month, m.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN {S.round_even('100.0 * (m.revenue - p.revenue) / p.revenue', 2)} END AS change_pct
FROM m LEFT JOIN m p ON m.idx = p.idx + 1
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH a AS (SELECT customer_id, count(*) AS orders, CAST(coalesce(sum({S.to_cents('net_amount')}), 0) AS DOUBLE) / 100.0 AS total_spend,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(DISTINCT product_category) AS categories,
  count(*) FILTER (WHERE returned = 1) AS returned_orders FROM tidy_orders GROUP BY customer_id)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, total_spend, {S.round_even('total_spend / CAST(orders AS DOUBLE)', 2)} AS avg_order_value,
  first_order_date, last_order_date, CAST(categories AS BIGINT) AS categories, CAST(returned_orders AS BIGINT) AS returned_orders,
  {S.round_even('100.0 * CAST(returned_orders AS DOUBLE) / CAST(orders AS DOUBLE)', 2)} AS return_rate_pct
FROM a
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH f AS (SELECT customer_id, min(order_date) AS first_date FROM tidy_orders GROUP BY customer_id),
c AS (SELECT t.customer_id, min(t.order_month) AS cohort FROM tidy_orders t JOIN f
      ON t.customer_id = f.customer_id AND t.order_date = f.first_date GROUP BY t.customer_id),
a AS (SELECT DISTINCT customer_id, order_month FROM tidy_orders),
j AS (SELECT c.cohort, CAST((CAST(substr(a.order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.order_month, 6, 2) AS INTEGER))
      - (CAST(substr(c.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort, 6, 2) AS INTEGER)) AS BIGINT) AS months_since
      FROM a JOIN c ON a.customer_id = c.customer_id),
k AS (SELECT cohort, months_since, count(*) AS active_customers FROM j GROUP BY cohort, months_since),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT k.cohort, k.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(k.active_customers AS BIGINT) AS active_customers,
  {S.round_even('100.0 * CAST(k.active_customers AS DOUBLE) / CAST(s.cohort_size AS DOUBLE)', 2)} AS retention_pct
FROM k JOIN s ON k.cohort = s.cohort
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH o AS (SELECT customer_id, customer_tier, date_diff('day', CAST(lag(order_date) OVER w AS DATE), CAST(order_date AS DATE)) AS days
  FROM tidy_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
l AS (SELECT 'customer' AS level, customer_id AS label, days FROM o WHERE days IS NOT NULL
      UNION ALL SELECT 'tier', customer_tier, days FROM o WHERE days IS NOT NULL)
SELECT level, label, CAST(count(*) AS BIGINT) AS intervals, CAST(min(days) AS BIGINT) AS min_days,
  CAST(quantile_cont(days, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS p50,
  CAST(quantile_cont(days, 0.75) AS DOUBLE) AS p75, CAST(max(days) AS BIGINT) AS max_days,
  {S.round_even('CAST(sum(days) AS DOUBLE) / CAST(count(*) AS DOUBLE)', 2)} AS avg_days
FROM l GROUP BY level, label
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, date_diff('day', CAST(max(order_date) AS DATE), (SELECT CAST(max(order_date) AS DATE) FROM tidy_orders)) AS recency_days,
  count(*) AS orders, coalesce(sum({S.to_cents('net_amount')}), 0) AS cents FROM tidy_orders GROUP BY customer_id)
SELECT customer_id, CAST(recency_days AS BIGINT) AS recency_days, CAST(orders AS BIGINT) AS orders, CAST(cents AS DOUBLE) / 100.0 AS total_spend,
  CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // (count(*) OVER ()) AS BIGINT) AS recency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // (count(*) OVER ()) AS BIGINT) AS frequency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY cents) - 1)) // (count(*) OVER ()) AS BIGINT) AS spend_score
FROM c
"""

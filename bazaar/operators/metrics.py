"""Grouped order metrics, rankings and winners.

Money is summed as whole cents (bigint), so totals are exact and do not
depend on partitioning; means divide that exact total once. Rankings run on
already aggregated rows, whose number is the number of labels, never the
number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.numbers import cents_to_amount, round_even, to_cents


def ranked(df: DataFrame, label: str, value: str, *, by_label: bool = False) -> DataFrame:
    """Add ``position``: 1-based rank by value descending, ties by label ascending.

    With ``by_label`` the rank is by label ascending alone (time series).
    """
    order = [F.col(label).asc()] if by_label else [F.col(value).desc(), F.col(label).asc()]
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def labelled(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def revenue_by(df: DataFrame, label: str, *, by_label: bool = False) -> DataFrame:
    """Exact net revenue per non-null label, as a 2-decimal double."""
    sums = labelled(df, label).groupBy(label).agg(F.sum(to_cents("net_amount")).alias("_cents"))
    out = sums.select(label, cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0))).alias("revenue"))
    return ranked(out, label, "revenue", by_label=by_label)


def counts_by(df: DataFrame, label: str) -> DataFrame:
    out = labelled(df, label).groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return ranked(out, label, "orders")


def shares_by(df: DataFrame, label: str) -> DataFrame:
    """Percentage of labelled rows per label, rounded half to even at 2 dp."""
    counts = labelled(df, label).groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    out = counts.select(label, round_even(F.col("_n") * F.lit(100.0) / total, 2).alias("share_pct"))
    return ranked(out, label, "share_pct")


def rate_by(df: DataFrame, label: str, flag: str, out: str) -> DataFrame:
    """100 x mean of a 0/1 flag per label, rounded at 2 dp."""
    agg = labelled(df, label).groupBy(label).agg(F.sum(flag).alias("_s"), F.count(flag).alias("_n"))
    value = round_even(F.try_divide(F.col("_s").cast("double"), F.col("_n").cast("double")) * F.lit(100.0), 2)
    return ranked(agg.select(label, value.alias(out)), label, out)


def mean_by(df: DataFrame, label: str, value: str, out: str, scale: int) -> DataFrame:
    """Exact mean of a value with ``scale`` units per one (100 for money), rounded at 2 dp."""
    units = F.rint(F.col(value) * F.lit(float(scale))).cast("bigint")
    agg = labelled(df, label).groupBy(label).agg(F.sum(units).alias("_s"), F.count(value).alias("_n"))
    mean = F.try_divide(F.col("_s").cast("double") / F.lit(float(scale)), F.col("_n").cast("double"))
    return ranked(agg.select(label, round_even(mean, 2).alias(out)), label, out)


SERIES = (
    # (series name, label column, kind)
    ("monthly_revenue", "order_month", "revenue_by_label"),
    ("category_revenue", "product_category", "revenue"),
    ("city_revenue", "city", "revenue"),
    ("payment_mix", "payment_method", "share"),
    ("channel_return_rate", "channel", "rate"),
    ("tier_aov", "customer_tier", "aov"),
    ("category_rating", "product_category", "rating"),
)


def grouped_metrics(df: DataFrame) -> DataFrame:
    """All seven grouped series from one scan, as (series, label, value, position).

    One ``GROUPING SETS`` aggregate over the six label columns computes every
    sum and count; each of its few rows then gives the values of the series
    that belong to its label column. ``grouping_id`` tells a real null label
    from a rolled-up one, and null labels are dropped.
    """
    labels = ["order_month", "product_category", "city", "payment_method", "channel", "customer_tier"]
    sets = [[F.col(c)] for c in labels]
    agg = df.groupingSets(sets, *[F.col(c) for c in labels]).agg(
        F.grouping_id().alias("_gid"),
        F.sum(to_cents("net_amount")).alias("_cents"),
        F.count("net_amount").alias("_net_n"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("returned").alias("_ret_s"),
        F.count("returned").alias("_ret_n"),
        F.sum(F.rint(F.col("rating") * F.lit(10.0)).cast("bigint")).alias("_rating_s"),
        F.count("rating").alias("_rating_n"),
    )
    revenue = cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0)))
    values = {
        "revenue_by_label": revenue,
        "revenue": revenue,
        "share": F.col("_rows").cast("double"),  # becomes a percentage once the series' total is known
        "rate": round_even(F.try_divide(F.col("_ret_s").cast("double"), F.col("_ret_n").cast("double")) * F.lit(100.0), 2),
        "aov": round_even(F.try_divide(F.col("_cents").cast("double") / F.lit(100.0), F.col("_net_n").cast("double")), 2),
        "rating": round_even(F.try_divide(F.col("_rating_s").cast("double") / F.lit(10.0), F.col("_rating_n").cast("double")), 2),
    }
    # grouping_id has one bit per label column, the first column highest; the grouped column's bit is 0.
    n = len(labels)
    entries = [
        F.struct(
            F.lit(name).alias("series"),
            F.lit(kind).alias("kind"),
            F.lit((1 << n) - 1 - (1 << (n - 1 - labels.index(label)))).alias("_set"),
            F.col(label).alias("label"),
            values[kind].alias("value"),
        )
        for name, label, kind in SERIES
    ]
    long = agg.select("_gid", F.inline(F.array(*entries))).where((F.col("_gid") == F.col("_set")) & F.col("label").isNotNull())
    share = round_even(F.col("value") * F.lit(100.0) / F.sum("value").over(Window.partitionBy("series")), 2)
    long = long.withColumn("value", F.when(F.col("kind") == "share", share).otherwise(F.col("value")))
    by_value = F.when(F.col("kind") != "revenue_by_label", F.col("value"))
    position = F.row_number().over(Window.partitionBy("series").orderBy(by_value.desc(), F.col("label").asc()))
    return long.select("series", "label", "value", position.cast("bigint").alias("position"))

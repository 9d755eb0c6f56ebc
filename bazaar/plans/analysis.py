"""Exploratory analysis of the clean order table.

Numeric summaries, correlations, the IQR outlier rule, grouped revenue and
mix metrics, their winners, and the one-record summary. Everything is an
aggregate over ``tidy_orders``; sums of money and of squares are exact
integer (cent) sums, so the figures do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions import sql as S
from bazaar.functions.numbers import cents_to_amount, round_even, to_cents
from bazaar.operators import metrics as M
from bazaar.operators.impute import Histogram, stacked_value_counts
from bazaar.operators.ranking import with_position
from bazaar.session import materialize
from bazaar.operators.stats import bucketed_quantiles, mode_from_counts
from bazaar.sources.tables import tidy_orders

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
CATEGORICAL_COLUMNS = (
    "gender",
    "city",
    "state",
    "customer_tier",
    "product_category",
    "payment_method",
    "channel",
    "age_group",
    "order_month",
)
_DEC = "decimal(38,0)"


def _cents(c: str) -> Column:
    return F.rint(F.col(c) * F.lit(100.0)).cast(_DEC)


def describe(df: DataFrame, columns=R.ANALYSIS_NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per column, at 2 decimals.

    Mean and variance come from exact sums of cents and squared cents;
    quartiles are exact and linearly interpolated, resolved inside a few value ranges.
    """
    aggs = []
    for c in columns:
        x = _cents(c)
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.sum(x).alias(f"{c}__s1"),
            F.sum(x * x).alias(f"{c}__s2"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    sums = df.agg(*aggs)
    rows = []
    for c in columns:
        n, s1, s2 = F.col(f"{c}__n"), F.col(f"{c}__s1"), F.col(f"{c}__s2")
        mean = F.try_divide(s1.cast("double") / F.lit(100.0), n.cast("double"))
        var_num = (n.cast(_DEC) * s2 - s1 * s1).cast("double")
        var = F.when(n >= 2, var_num / (n.cast("double") * (n - 1).cast("double")) / F.lit(10000.0))
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                n.cast("bigint").alias("n"),
                round_even(mean, 2).alias("mean"),
                round_even(F.sqrt(var), 2).alias("std"),
                round_even(F.col(f"{c}__min").cast("double"), 2).alias("min"),
                round_even(F.col(f"{c}__max").cast("double"), 2).alias("max"),
            )
        )
    moments = sums.select(F.inline(F.array(*rows)))
    quart = bucketed_quantiles(df, columns, QUARTILES).drop("n")
    out = moments.join(quart, "column_name", "left")
    return out.select(
        "column_name", "n", "mean", "std", "min", *[round_even(F.col(q), 2).alias(q) for q in QUARTILES], "max"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(tidy_orders(spark, data_dir))


def _pair_sums(df: DataFrame, a: str, b: str, tag: str) -> list[Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, _cents(a)), F.when(both, _cents(b))
    return [
        F.count(x).alias(f"{tag}__n"),
        F.sum(x).alias(f"{tag}__sx"),
        F.sum(y).alias(f"{tag}__sy"),
        F.sum(x * x).alias(f"{tag}__sxx"),
        F.sum(y * y).alias(f"{tag}__syy"),
        F.sum(x * y).alias(f"{tag}__sxy"),
    ]


def _pair_r(tag: str) -> Column:
    """Pearson r from exact integer sums; null for < 2 rows or zero variance."""
    n = F.col(f"{tag}__n").cast(_DEC)
    sx, sy = F.col(f"{tag}__sx"), F.col(f"{tag}__sy")
    cov = (n * F.col(f"{tag}__sxy") - sx * sy).cast("double")
    vx = (n * F.col(f"{tag}__sxx") - sx * sx).cast("double")
    vy = (n * F.col(f"{tag}__syy") - sy * sy).cast("double")
    clamped = F.least(F.greatest(cov / F.sqrt(vx) / F.sqrt(vy), F.lit(-1.0)), F.lit(1.0))
    return round_even(F.when((F.col(f"{tag}__n") >= 2) & (vx > 0) & (vy > 0), clamped), 2)


def correlations(df: DataFrame, columns=R.ANALYSIS_NUMERIC_COLUMNS) -> DataFrame:
    """Pearson matrix (column_a, column_b, r), each pair over the rows where both are given.

    Rows are summed by which of the columns are null, so one sum per column
    and per pair serves every pair; the few null patterns are added up per
    pair afterwards. All sums are exact.
    """
    null_bits = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(columns)), F.lit(0))
    cents = df.select(null_bits.alias("_nulls"), *[F.rint(F.col(c) * F.lit(100.0)).cast("decimal(18,0)").alias(c) for c in columns])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    patterns = cents.groupBy("_nulls").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(columns)],
        *[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"_p{i}_{j}") for i, j in pairs],
    )
    terms = {"n": "_n", "sx": "_s{i}", "sy": "_s{j}", "sxx": "_p{i}_{i}", "syy": "_p{j}_{j}", "sxy": "_p{i}_{j}"}
    entries = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(j).alias("j"),
            F.lit(1 << i | 1 << j).alias("_used"),
            *[F.col(source.format(i=i, j=j)).cast(_DEC).alias(term) for term, source in terms.items()],
        )
        for i, j in pairs
    ]
    given = patterns.select("_nulls", F.inline(F.array(*entries))).where(F.col("_nulls").bitwiseAND(F.col("_used")) == 0)
    sums = given.groupBy("i", "j").agg(*[F.sum(t).alias(t) for t in terms])
    found = sums.select("i", "j", _r(*[F.col(t) for t in terms]).alias("r"))
    cells = [(a, b, min(i, j), max(i, j)) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    matrix = df.sparkSession.createDataFrame(cells, "column_a string, column_b string, i int, j int")
    return matrix.join(F.broadcast(found), ["i", "j"], "left").select("column_a", "column_b", "r")  # one row per pair


def _r(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r from exact integer sums; null for < 2 rows or zero variance."""
    cov = (n * sxy - sx * sy).cast("double")
    vx = (n * sxx - sx * sx).cast("double")
    vy = (n * syy - sy * sy).cast("double")
    clamped = F.least(F.greatest(cov / F.sqrt(vx) / F.sqrt(vy), F.lit(-1.0)), F.lit(1.0))
    return round_even(F.when((n >= 2) & (vx > 0) & (vy > 0), clamped), 2)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations(tidy_orders(spark, data_dir))


def discount_revenue_r(df: DataFrame) -> DataFrame:
    return df.agg(*_pair_sums(df, "discount_pct", "net_amount", "d")).select(_pair_r("d").alias("r"))


def discount_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_revenue_r(tidy_orders(spark, data_dir))


NET_QUANTILES = {"q1": 0.25, "_median": 0.5, "q3": 0.75}


def fence(df: DataFrame, value: str = "net_amount", quantiles: DataFrame | None = None) -> DataFrame:
    """q1, q3, iqr and the upper fence q3 + 1.5 iqr of a column, unrounded.

    ``quantiles`` may pass in an already computed row holding q1 and q3.
    """
    q = bucketed_quantiles(df, [value], NET_QUANTILES) if quantiles is None else quantiles
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", iqr.alias("iqr"), (F.col("q3") + F.lit(1.5) * iqr).alias("upper_fence"))


def iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    return fence(tidy_orders(spark, data_dir))


def outliers(df: DataFrame, value: str = "net_amount", key: str = "order_id") -> DataFrame:
    """Rows strictly above the upper fence, with their rank (largest first)."""
    upper = fence(df, value).select("upper_fence")
    above = df.crossJoin(F.broadcast(upper)).where(F.col(value) > F.col("upper_fence")).drop("upper_fence")
    return with_position(above, [F.col(value).desc(), F.col(key).asc()])


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers(tidy_orders(spark, data_dir))


def outlier_counts(df: DataFrame, value: str = "net_amount", quantiles: DataFrame | None = None) -> DataFrame:
    upper = fence(df, value, quantiles).select("upper_fence")
    counted = df.crossJoin(F.broadcast(upper)).agg(
        F.count_if(F.col(value) > F.col("upper_fence")).cast("bigint").alias("outlier_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    )
    pct = F.try_divide(F.col("outlier_count").cast("double") * F.lit(100.0), F.col("total_rows").cast("double"))
    return counted.select("outlier_count", "total_rows", round_even(pct, 2).alias("outlier_pct"))


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_counts(tidy_orders(spark, data_dir))


def kpis(df: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """orders, distinct customers, exact total, mean and median order value.

    ``quantiles`` may pass in an already computed row holding the median.
    """
    totals = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("customer_id").cast("bigint").alias("customer_count"),
        F.sum(to_cents("net_amount")).alias("_cents"),
        F.count("net_amount").alias("_n"),
    )
    q = bucketed_quantiles(df, ["net_amount"], NET_QUANTILES) if quantiles is None else quantiles
    median = q.select("_median")
    total = cents_to_amount(F.coalesce(F.col("_cents"), F.lit(0)))
    mean = F.try_divide(total, F.col("_n").cast("double"))
    return totals.crossJoin(median).select(
        "row_count",
        "customer_count",
        total.alias("total_revenue"),
        round_even(mean, 2).alias("average_order_value"),
        round_even(F.col("_median"), 2).alias("median_order_value"),
    )


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis(tidy_orders(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.revenue_by(tidy_orders(spark, data_dir), "order_month", by_label=True)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.revenue_by(tidy_orders(spark, data_dir), "product_category")


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.revenue_by(tidy_orders(spark, data_dir), "city")


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.counts_by(tidy_orders(spark, data_dir), "payment_method")


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shares_by(tidy_orders(spark, data_dir), "payment_method")


def return_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rate_by(tidy_orders(spark, data_dir), "channel", "returned", "return_rate_pct")


def avg_order_value_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mean_by(tidy_orders(spark, data_dir), "customer_tier", "net_amount", "avg_order_value", 100)


def avg_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mean_by(tidy_orders(spark, data_dir), "product_category", "rating", "avg_rating", 10)


def grouped_metrics_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.grouped_metrics(tidy_orders(spark, data_dir))


def top_five(bundle: DataFrame) -> DataFrame:
    names = {"category_revenue": "category", "city_revenue": "city"}
    top = bundle.where(F.col("series").isin(*names) & (F.col("position") <= 5))
    series = F.when(F.col("series") == "category_revenue", F.lit("category")).otherwise(F.lit("city"))
    return top.select(series.alias("series"), "label", F.col("value").alias("revenue"), "position")


def top_categories_and_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tidy_orders(spark, data_dir)
    cat = M.revenue_by(df, "product_category").where(F.col("position") <= 5)
    city = M.revenue_by(df, "city").where(F.col("position") <= 5)
    return cat.select(F.lit("category").alias("series"), F.col("product_category").alias("label"), "revenue", "position").unionByName(
        city.select(F.lit("city").alias("series"), F.col("city").alias("label"), "revenue", "position")
    )


WINNER_OF = {
    "top_category_by_revenue": "category_revenue",
    "top_city_by_revenue": "city_revenue",
    "best_sales_month": "monthly_revenue",
    "most_used_payment_method": "payment_mix",
    "highest_average_order_value_tier": "tier_aov",
    "highest_rated_category": "category_rating",
    "highest_return_rate_channel": "channel_return_rate",
}


def winners(bundle: DataFrame) -> DataFrame:
    """(metric, winner): highest value, ties to the smallest (earliest) label.

    Revenue series compare exact cent totals; the others their 2-decimal values.
    """
    best = bundle.groupBy("series").agg(F.min(F.struct((-F.col("value")).alias("v"), F.col("label").alias("l"))).alias("b"))
    best = best.select("series", F.col("b.l").alias("winner"))
    metrics = bundle.sparkSession.createDataFrame(list(WINNER_OF.items()), "metric string, series string")
    return F.broadcast(metrics).join(best, "series", "left").select("metric", "winner")


def metric_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners(M.grouped_metrics(tidy_orders(spark, data_dir)))


def summary_record(df: DataFrame) -> DataFrame:
    """The 16-field summary: KPIs, winners, correlation, outliers, top-5 maps."""
    bundle = materialize(M.grouped_metrics(df), "grouped-metrics")
    net = bucketed_quantiles(df, ["net_amount"], NET_QUANTILES)
    win = winners(bundle).groupBy().pivot("metric", list(WINNER_OF)).agg(F.first("winner"))
    top = top_five(bundle)

    def top_map(series: str) -> DataFrame:
        entries = top.where(F.col("series") == series).agg(
            F.sort_array(F.collect_list(F.struct("position", F.struct(F.col("label").alias("key"), F.col("revenue").alias("value")).alias("kv")))).alias("e")
        )
        return entries.select(F.map_from_entries(F.transform("e", lambda s: s["kv"])).alias(f"top_{'categories' if series == 'category' else 'cities'}"))

    record = (
        kpis(df, net)
        .crossJoin(win)
        .crossJoin(discount_revenue_r(df).withColumnRenamed("r", "discount_to_revenue_correlation"))
        .crossJoin(outlier_counts(df, quantiles=net).select(F.col("outlier_count").alias("outlier_orders")))
        .crossJoin(top_map("category"))
        .crossJoin(top_map("city"))
    )
    return record.select(
        "row_count",
        "customer_count",
        "total_revenue",
        "average_order_value",
        "median_order_value",
        "top_category_by_revenue",
        "top_city_by_revenue",
        "most_used_payment_method",
        "best_sales_month",
        "highest_average_order_value_tier",
        "highest_rated_category",
        "highest_return_rate_channel",
        "discount_to_revenue_correlation",
        "outlier_orders",
        "top_categories",
        "top_cities",
    )


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_record(tidy_orders(spark, data_dir))


def modes_of(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column: most frequent non-null value (smallest on ties) and its rows."""
    counts = stacked_value_counts(df, [Histogram(c, F.col(c), False) for c in columns])
    modes = mode_from_counts(counts, ["name"], "text", out_col="mode", out_rows_col="mode_rows")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = F.broadcast(names).join(modes, names["column_name"] == modes["name"], "left")
    return out.select("column_name", "mode", F.coalesce(F.col("mode_rows"), F.lit(0)).cast("bigint").alias("mode_rows"))


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return modes_of(tidy_orders(spark, data_dir))


def sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean rows with their position by order date, then order id."""
    return with_position(tidy_orders(spark, data_dir), [F.col("order_date").asc(), F.col("order_id").asc()])


# SQL twins (DuckDB, over views named like the tables) ---------------------

_CENTS = "CAST(round_even(({x})::DOUBLE * 100.0, 0) AS HUGEINT)"


def _cents_sql(x: str) -> str:
    return _CENTS.format(x=x)


def _describe_sql() -> str:
    rows = []
    for c in R.ANALYSIS_NUMERIC_COLUMNS:
        x = _cents_sql(c)
        q = {name: S.quantile_of("tidy_orders", None, c, v) for name, v in QUARTILES.items()}
        rows.append(
            f"""SELECT '{c}' AS column_name, CAST(n AS BIGINT) AS n,
  {S.round_even('(CAST(s1 AS DOUBLE) / 100.0) / n', 2)} AS mean,
  {S.round_even('sqrt(CASE WHEN n >= 2 THEN CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE)) / 10000.0 END)', 2)} AS std,
  {S.round_even('mn', 2)} AS min, {S.round_even(f'({q["p25"]})', 2)} AS p25, {S.round_even(f'({q["p50"]})', 2)} AS p50,
  {S.round_even(f'({q["p75"]})', 2)} AS p75, {S.round_even('mx', 2)} AS max
FROM (SELECT count({c}) AS n, sum({x}) AS s1, sum({x} * {x}) AS s2, min({c}) AS mn, max({c}) AS mx FROM tidy_orders)"""
        )
    return "\nUNION ALL\n".join(rows)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    x, y = f"(CASE WHEN {both} THEN {_cents_sql(a)} END)", f"(CASE WHEN {both} THEN {_cents_sql(b)} END)"
    sums = f"count({x}) AS n, sum({x}) AS sx, sum({y}) AS sy, sum({x} * {x}) AS sxx, sum({y} * {y}) AS syy, sum({x} * {y}) AS sxy"
    r = "CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN least(greatest(cov / sqrt(vx) / sqrt(vy), -1.0::DOUBLE), 1.0::DOUBLE) END"
    return (
        f"SELECT {S.round_even(r, 2)} AS r FROM ("
        f"SELECT n, CAST(n * sxy - sx * sy AS DOUBLE) AS cov, CAST(n * sxx - sx * sx AS DOUBLE) AS vx, "
        f"CAST(n * syy - sy * sy AS DOUBLE) AS vy FROM (SELECT {sums} FROM tidy_orders))"
    )


def _correlation_sql() -> str:
    cols = R.ANALYSIS_NUMERIC_COLUMNS
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, r FROM ({_pair_sql(a, b)})")
            if a != b:
                parts.append(f"SELECT '{b}' AS column_a, '{a}' AS column_b, r FROM ({_pair_sql(a, b)})")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()
DISCOUNT_REVENUE_CORRELATION_SQL = _pair_sql("discount_pct", "net_amount")

_FENCE_SQL = (
    f"SELECT q1, q3, q3 - q1 AS iqr, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence FROM "
    f"({S.quantile_of('tidy_orders', None, 'net_amount', 0.25, 'q1')}), ({S.quantile_of('tidy_orders', None, 'net_amount', 0.75, 'q3')})"
)
IQR_FENCE_SQL = _FENCE_SQL

ORDER_VALUE_OUTLIERS_SQL = f"""
WITH f AS ({_FENCE_SQL})
SELECT t.*, CAST(row_number() OVER (ORDER BY t.net_amount DESC, t.order_id) AS BIGINT) AS position
FROM tidy_orders t, f WHERE t.net_amount > f.upper_fence
"""

OUTLIER_SHARE_SQL = f"""
WITH f AS ({_FENCE_SQL}), c AS (SELECT CAST(count(*) FILTER (WHERE t.net_amount > f.upper_fence) AS BIGINT) AS outlier_count,
  CAST(count(*) AS BIGINT) AS total_rows FROM tidy_orders t, f)
SELECT outlier_count, total_rows, {S.round_even('CASE WHEN total_rows > 0 THEN CAST(outlier_count AS DOUBLE) * 100.0 / total_rows END', 2)} AS outlier_pct FROM c
"""

_TOTAL = f"CAST(coalesce(sum({S.to_cents('net_amount')}), 0) AS DOUBLE) / 100.0"

ORDER_KPIS_SQL = f"""
WITH k AS (SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
  {_TOTAL} AS total_revenue, count(net_amount) AS n FROM tidy_orders),
m AS ({S.median_of('tidy_orders', None, 'net_amount', 'med')})
SELECT row_count, customer_count, total_revenue, {S.round_even('CASE WHEN n > 0 THEN total_revenue / n END', 2)} AS average_order_value,
  {S.round_even('med', 2)} AS median_order_value FROM k, m
"""


def _ranked_sql(label: str, value_expr: str, value: str, by_label: bool = False) -> str:
    order = label if by_label else f"{value} DESC, {label}"
    return (
        f"SELECT {label}, {value}, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position FROM "
        f"(SELECT {label}, {value_expr} AS {value} FROM tidy_orders WHERE {label} IS NOT NULL GROUP BY {label})"
    )


REVENUE_BY_MONTH_SQL = _ranked_sql("order_month", _TOTAL, "revenue", by_label=True)
REVENUE_BY_CATEGORY_SQL = _ranked_sql("product_category", _TOTAL, "revenue")
REVENUE_BY_CITY_SQL = _ranked_sql("city", _TOTAL, "revenue")
PAYMENT_COUNTS_SQL = _ranked_sql("payment_method", "CAST(count(*) AS BIGINT)", "orders")
PAYMENT_SHARES_SQL = _ranked_sql(
    "payment_method", S.round_even("count(*) * 100.0 / sum(count(*)) OVER ()", 2), "share_pct"
)
_RATE = S.round_even("(CAST(sum(returned) AS DOUBLE) / count(returned)) * 100.0", 2)
RETURN_RATE_BY_CHANNEL_SQL = _ranked_sql("channel", _RATE, "return_rate_pct")
_AOV = S.round_even(f"({_TOTAL}) / count(net_amount)", 2)
AVG_ORDER_VALUE_BY_TIER_SQL = _ranked_sql("customer_tier", _AOV, "avg_order_value")
_RATING = S.round_even(f"(CAST(sum(CAST(round_even(rating * 10.0, 0) AS BIGINT)) AS DOUBLE) / 10.0) / count(rating)", 2)
AVG_RATING_BY_CATEGORY_SQL = _ranked_sql("product_category", _RATING, "avg_rating")

_BUNDLE_PARTS = (
    ("monthly_revenue", "order_month", _TOTAL, True),
    ("category_revenue", "product_category", _TOTAL, False),
    ("city_revenue", "city", _TOTAL, False),
    ("payment_mix", "payment_method", S.round_even("count(*) * 100.0 / sum(count(*)) OVER ()", 2), False),
    ("channel_return_rate", "channel", _RATE, False),
    ("tier_aov", "customer_tier", _AOV, False),
    ("category_rating", "product_category", _RATING, False),
)

GROUPED_METRICS_BUNDLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS series, {label} AS label, value, position FROM ({_ranked_sql(label, expr, 'value', by)})"
    for name, label, expr, by in _BUNDLE_PARTS
)

TOP_CATEGORIES_AND_CITIES_SQL = (
    f"SELECT 'category' AS series, product_category AS label, revenue, position FROM ({REVENUE_BY_CATEGORY_SQL}) WHERE position <= 5"
    f"\nUNION ALL\nSELECT 'city' AS series, city AS label, revenue, position FROM ({REVENUE_BY_CITY_SQL}) WHERE position <= 5"
)

METRIC_WINNERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS metric, (SELECT label FROM ({GROUPED_METRICS_BUNDLE_SQL}) b WHERE b.series = '{series}' "
    f"ORDER BY value DESC, label LIMIT 1) AS winner"
    for metric, series in WINNER_OF.items()
)


def _column_mode_sql() -> str:
    parts = []
    for c in CATEGORICAL_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, (SELECT v FROM ({S.mode_of('tidy_orders', None, c)})) AS mode, "
            f"CAST(coalesce((SELECT v_rows FROM ({S.mode_of('tidy_orders', None, c)})), 0) AS BIGINT) AS mode_rows"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_MODE_SQL = _column_mode_sql()

SORT_ORDERS_SQL = "SELECT *, CAST(row_number() OVER (ORDER BY order_date, order_id) AS BIGINT) AS position FROM tidy_orders"


def _eda_summary_sql() -> str:
    order = [
        "top_category_by_revenue", "top_city_by_revenue", "most_used_payment_method", "best_sales_month",
        "highest_average_order_value_tier", "highest_rated_category", "highest_return_rate_channel",
    ]
    win_cols = ", ".join(f"(SELECT winner FROM ({METRIC_WINNERS_SQL}) w WHERE w.metric = '{m}') AS {m}" for m in order)

    def top_map(series: str) -> str:
        return (
            f"(SELECT map_from_entries(list(struct_pack(k := label, v := revenue) ORDER BY position)) "
            f"FROM ({TOP_CATEGORIES_AND_CITIES_SQL}) t WHERE t.series = '{series}')"
        )

    return (
        f"SELECT k.row_count, k.customer_count, k.total_revenue, k.average_order_value, k.median_order_value, {win_cols}, "
        f"(SELECT r FROM ({DISCOUNT_REVENUE_CORRELATION_SQL})) AS discount_to_revenue_correlation, "
        f"(SELECT outlier_count FROM ({OUTLIER_SHARE_SQL})) AS outlier_orders, "
        f"{top_map('category')} AS top_categories, {top_map('city')} AS top_cities FROM ({ORDER_KPIS_SQL}) k"
    )


EDA_SUMMARY_SQL = _eda_summary_sql()


def write_eda_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run the analysis once and write its record and tables.

    Fails if the clean input is missing. Writes the summary as one JSON
    record (nulls kept), the numeric summary, the correlation matrix, the
    outlier rows in position order, monthly, category and city revenue and
    the payment mix; returns the paths written.
    """
    from bazaar.sources import sinks

    df = tidy_orders(spark, data_dir)
    paths = {n: f"{out_dir}/{n}" for n in ("eda_summary", "numeric_summary", "correlation_matrix", "order_value_outliers",
                                            "monthly_revenue", "category_revenue", "city_revenue", "payment_mix")}
    sinks.write_json_record(summary_record(df), paths["eda_summary"])
    sinks.write_small_csv(describe(df), paths["numeric_summary"])
    sinks.write_small_csv(correlations(df), paths["correlation_matrix"])
    sinks.write_sorted_csv(outliers(df), paths["order_value_outliers"], ["position"])
    sinks.write_small_csv(M.revenue_by(df, "order_month", by_label=True), paths["monthly_revenue"])
    sinks.write_small_csv(M.revenue_by(df, "product_category"), paths["category_revenue"])
    sinks.write_small_csv(M.revenue_by(df, "city"), paths["city_revenue"])
    sinks.write_small_csv(M.shares_by(df, "payment_method"), paths["payment_mix"])
    return paths

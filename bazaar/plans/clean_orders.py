"""The cleaning job and the reports written beside the clean table.

``clean_orders`` returns the 24-column clean table; ``write_clean_outputs``
runs the job once and writes the sorted table, its per-column quality
summary, the cleaning audit and the quarantine of dropped lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions.dates import parse_mixed_date
from bazaar.functions.numbers import cents_to_amount, extract_number, round_even, to_cents
from bazaar.functions.text import MISSING_TOKENS, null_if_missing
from bazaar.operators.canonical import canonicalize
from bazaar.operators.dedup import dedup_by_key, duplicate_counts
from bazaar.operators.impute import fill_by_table
from bazaar.operators.joins import small_side
from bazaar.functions import sql as S
from bazaar.plans.cleaning import clean_ctes_sql, clean_orders_table, order_amounts, validated
from bazaar.plans.raw_lines import KEPT_LINES_SQL
from bazaar.session import materialize
from bazaar.sources import sinks
from bazaar.sources.tables import city_states, order_rows, value_aliases


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines to one clean row per surviving order (24 columns)."""
    raw = order_rows(spark, data_dir)
    return clean_orders_table(raw, value_aliases(spark, data_dir), city_states(spark, data_dir))


def quality_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per clean column: missing raw values before, nulls in the clean table after."""
    before = raw.agg(*[F.count_if(F.col(c).isNull() | F.col(c).isin(*MISSING_TOKENS)).alias(c) for c in R.RAW_COLUMNS])
    after = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in R.CLEAN_COLUMNS])
    entries = []
    for c in R.CLEAN_COLUMNS:
        b = F.col(f"b.{c}") if c in R.RAW_COLUMNS else F.lit(None)
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                b.cast("bigint").alias("missing_before"),
                F.col(f"a.{c}").cast("bigint").alias("missing_after"),
            )
        )
    return before.alias("b").crossJoin(after.alias("a")).select(F.inline(F.array(*entries)))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_summary(order_rows(spark, data_dir), clean_orders(spark, data_dir))


def audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One-row reconciliation: raw = exact + key duplicates + dropped + clean."""
    dups = duplicate_counts(raw, R.RAW_COLUMNS, "order_id")
    nulls = sum((F.col(c).isNull().cast("bigint") for c in R.CLEAN_COLUMNS), F.lit(0).cast("bigint"))
    stats = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum(nulls).alias("remaining_nulls"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return dups.crossJoin(stats).select(
        F.col("total_rows").alias("raw_rows"),
        "exact_duplicates",
        "key_duplicates",
        (F.col("kept_rows") - F.col("clean_rows")).cast("bigint").alias("dropped_required"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        F.coalesce(F.col("remaining_nulls"), F.lit(0)).cast("bigint").alias("remaining_nulls"),
        F.col("distinct_customers").cast("bigint").alias("distinct_customers"),
        "first_order_date",
        "last_order_date",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit(order_rows(spark, data_dir), clean_orders(spark, data_dir))


def incomplete_lines(kept: DataFrame) -> DataFrame:
    """Kept lines lacking an id or a valid date, with one flag per reason."""
    lines = kept.select(
        "_seq",
        null_if_missing("order_id").alias("order_id"),
        null_if_missing("customer_id").alias("customer_id"),
        parse_mixed_date("order_date").isNull().alias("bad_order_date"),
        parse_mixed_date("signup_date").isNull().alias("bad_signup_date"),
    )
    flagged = lines.select(
        "_seq",
        "order_id",
        "customer_id",
        F.col("order_id").isNull().alias("no_order_id"),
        F.col("customer_id").isNull().alias("no_customer_id"),
        "bad_order_date",
        "bad_signup_date",
    )
    return flagged.where(F.col("no_order_id") | F.col("no_customer_id") | F.col("bad_order_date") | F.col("bad_signup_date"))


def incomplete_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_lines(dedup_by_key(order_rows(spark, data_dir), "order_id"))


def state_mismatches(clean: DataFrame, cities: DataFrame) -> DataFrame:
    lookup = small_side(cities.select(F.col("city").alias("_city"), F.col("state").alias("expected_state")).dropDuplicates(["_city"]))
    joined = clean.join(lookup, clean["city"] == lookup["_city"], "inner")
    return joined.where(F.col("state").isNotNull() & (F.col("state") != F.col("expected_state"))).select(
        "order_id", "customer_id", "city", "state", "expected_state"
    )


def city_state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose state differs from the state listed for their city."""
    return state_mismatches(clean_orders(spark, data_dir), city_states(spark, data_dir))


def raw_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue from the raw lines with the least cleaning that makes it meaningful.

    Keep-first deduplication, canonical category, validated numbers, nulls
    filled with table-wide exact medians, rounding and amounts; no line is
    dropped for missing ids or dates.
    """
    kept = dedup_by_key(order_rows(spark, data_dir), "order_id")
    lines = kept.select(
        "_seq",
        "product_category",
        *[extract_number(c).alias(c) for c in ("quantity", "unit_price", "discount_pct")],
    )
    lines = canonicalize(validated(lines), value_aliases(spark, data_dir), ["product_category"])
    filled = fill_by_table(lines, medians=("quantity", "unit_price", "discount_pct"))
    rounded = filled.select(
        "product_category",
        round_even(F.col("quantity"), 0).cast("bigint").alias("quantity"),
        round_even(F.col("unit_price"), 2).alias("unit_price"),
        round_even(F.col("discount_pct"), 2).alias("discount_pct"),
    )
    amounts = order_amounts(rounded).where(F.col("product_category").isNotNull())
    revenue = amounts.groupBy("product_category").agg(F.sum(to_cents("net_amount")).alias("_cents"))
    from bazaar.operators.metrics import ranked

    return ranked(revenue.select("product_category", cents_to_amount(F.coalesce("_cents", F.lit(0))).alias("revenue")), "product_category", "revenue")


def write_clean_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run the cleaning job once and write its table and reports.

    Fails if the raw input is missing. Writes the clean table sorted by
    order date then order id, the per-column quality summary, the audit and
    the quarantine of dropped lines; returns the paths written.
    """
    raw = order_rows(spark, data_dir)
    clean = materialize(clean_orders(spark, data_dir), "clean-orders")
    paths = {
        "clean_orders": f"{out_dir}/clean_orders",
        "data_quality_summary": f"{out_dir}/data_quality_summary",
        "cleaning_audit": f"{out_dir}/cleaning_audit",
        "incomplete_order_rows": f"{out_dir}/incomplete_order_rows",
    }
    sinks.write_sorted_csv(clean, paths["clean_orders"], ["order_date", "order_id"])
    sinks.write_small_csv(quality_summary(raw, clean), paths["data_quality_summary"])
    sinks.write_small_csv(audit(raw, clean), paths["cleaning_audit"])
    sinks.write_table(incomplete_order_rows(spark, data_dir), paths["incomplete_order_rows"])
    return paths

# SQL twins (DuckDB, over views named like the tables) ---------------------

CLEAN_ORDERS_SQL = "WITH " + clean_ctes_sql() + "\nSELECT * FROM clean"


DATA_QUALITY_SUMMARY_SQL = (
    "WITH "
    + clean_ctes_sql()
    + ",\nbefore AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {S.is_missing(c)}) AS BIGINT) AS missing_before FROM order_rows"
        for c in R.RAW_COLUMNS
    )
    + "),\nafter AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_after FROM clean" for c in R.CLEAN_COLUMNS)
    + ")\nSELECT after.column_name, before.missing_before, after.missing_after FROM after LEFT JOIN before USING (column_name)"
)

CLEANING_AUDIT_SQL = (
    "WITH "
    + clean_ctes_sql()
    + ",\ng AS (SELECT "
    + ", ".join(f"{S.null_if_missing(c)} AS {c}" for c in R.RAW_COLUMNS)
    + ", count(*) AS n FROM order_rows GROUP BY ALL),\n"
    + "dups AS (SELECT sum(n) AS raw_rows, sum(n) - count(*) AS exact_duplicates, "
    + "count(*) - (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)) AS key_duplicates, "
    + "count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS kept FROM g),\n"
    + "c AS (SELECT count(*) AS clean_rows, sum("
    + " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in R.CLEAN_COLUMNS)
    + ") AS remaining_nulls, count(DISTINCT customer_id) AS distinct_customers, min(order_date) AS first_order_date, "
    + "max(order_date) AS last_order_date FROM clean)\n"
    + "SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(exact_duplicates AS BIGINT) AS exact_duplicates, "
    + "CAST(key_duplicates AS BIGINT) AS key_duplicates, CAST(kept - clean_rows AS BIGINT) AS dropped_required, "
    + "CAST(clean_rows AS BIGINT) AS clean_rows, CAST(coalesce(remaining_nulls, 0) AS BIGINT) AS remaining_nulls, "
    + "CAST(distinct_customers AS BIGINT) AS distinct_customers, first_order_date, last_order_date FROM dups, c"
)

INCOMPLETE_ORDER_ROWS_SQL = (
    "WITH kept AS ("
    + KEPT_LINES_SQL
    + f"""), f AS (SELECT _seq, {S.null_if_missing('order_id')} AS order_id, {S.null_if_missing('customer_id')} AS customer_id,
    {S.parse_date('order_date')} IS NULL AS bad_order_date, {S.parse_date('signup_date')} IS NULL AS bad_signup_date FROM kept)
SELECT _seq, order_id, customer_id, order_id IS NULL AS no_order_id, customer_id IS NULL AS no_customer_id,
       bad_order_date, bad_signup_date FROM f
WHERE order_id IS NULL OR customer_id IS NULL OR bad_order_date OR bad_signup_date"""
)

CITY_STATE_MISMATCHES_SQL = (
    "WITH "
    + clean_ctes_sql()
    + """
SELECT clean.order_id, clean.customer_id, clean.city, clean.state, cs.state AS expected_state
FROM clean JOIN cs ON clean.city = cs.city WHERE clean.state IS NOT NULL AND clean.state <> cs.state"""
)


def _raw_category_revenue_sql() -> str:
    valid = {c: S.within(S.extract_number(c), *R.NUMERIC_RANGES[c]) for c in ("quantity", "unit_price", "discount_pct")}
    meds = ",\n".join(f"t_{c} AS ({S.median_of('v', None, c)})" for c in valid)
    filled = ", ".join(f"coalesce(v.{c}, (SELECT v FROM t_{c})) AS {c}" for c in valid)
    return f"""WITH kept AS ({KEPT_LINES_SQL}),
v AS (SELECT {S.vocabulary_lookup('product_category', 'product_category')} AS product_category,
      {", ".join(f"{e} AS {c}" for c, e in valid.items())} FROM kept),
{meds},
f AS (SELECT product_category, {filled} FROM v),
r AS (SELECT product_category, CAST({S.round_even('quantity', 0)} AS BIGINT) AS quantity, {S.round_even('unit_price', 2)} AS unit_price,
      {S.round_even('discount_pct', 2)} AS discount_pct FROM f),
g AS (SELECT product_category, discount_pct, {S.round_even('quantity * unit_price', 2)} AS gross_amount FROM r),
d AS (SELECT product_category, gross_amount, {S.round_even('gross_amount * discount_pct / 100.0', 2)} AS discount_amount FROM g),
n AS (SELECT product_category, {S.round_even('gross_amount - discount_amount', 2)} AS net_amount FROM d WHERE product_category IS NOT NULL),
s AS (SELECT product_category, CAST(coalesce(sum({S.to_cents('net_amount')}), 0) AS DOUBLE) / 100.0 AS revenue FROM n GROUP BY product_category)
SELECT product_category, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, product_category) AS BIGINT) AS position FROM s"""


RAW_CATEGORY_REVENUE_SQL = _raw_category_revenue_sql()

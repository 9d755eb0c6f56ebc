"""Imputation jobs: each fill rule on its own, and the whole cascade.

All of them work on the *standardised lines*: the first raw line of every
order id, with names, labels, flags, dates and numbers standardised but
nothing filled yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import parse_mixed_date
from bazaar.functions.text import null_if_missing
from bazaar.operators.dedup import dedup_by_key
from bazaar.operators.impute import GroupFill, fill_by_groups, fill_by_table, group_statistics
from bazaar.functions import sql as S
from bazaar.plans.cleaning import CUSTOMER_MODE_COLUMNS, CityStates, drop_missing_required as keep_complete
from bazaar.plans.cleaning import impute_cascade as cascade
from bazaar.plans.cleaning import cascade_ctes_sql, standardized_ctes_sql, standardized_lines
from bazaar.session import materialize
from bazaar.sources.tables import city_states, order_rows, value_aliases

GLOBAL_MODE_COLUMNS = ("city", "payment_method", "channel", "customer_tier", "gender")
GLOBAL_MEDIAN_COLUMNS = ("age", "quantity", "unit_price", "discount_pct", "rating")
CASCADE_COLUMNS = (
    "_seq",
    "customer_name",
    "gender",
    "age",
    "city",
    "state",
    "customer_tier",
    "product_category",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "channel",
    "rating",
    "returned",
)


def standardized(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``_seq`` and the given columns of the standardised lines; all of them if none are given."""
    return standardized_lines(order_rows(spark, data_dir), value_aliases(spark, data_dir), columns or None)


def fill_state_from_city(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = standardized(spark, data_dir, "city", "state")
    filled = CityStates(city_states(spark, data_dir)).fill_state(lines)
    return filled.select("_seq", "city", "state")


def fill_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer attributes from the customer's mode; category from the product's.

    Every mode is taken over standardised values only, not over other fills.
    """
    lines = standardized(spark, data_dir, "customer_id", "product_name", *CUSTOMER_MODE_COLUMNS, "product_category")
    lines = materialize(lines, "standardized-lines")
    by_customer = materialize(group_statistics(lines, "customer_id", CUSTOMER_MODE_COLUMNS, prefix="_c_"), "customer-stats")
    by_product = materialize(group_statistics(lines, "product_name", ["product_category"], prefix="_p_"), "product-stats")
    filled = fill_by_groups(
        lines,
        [
            GroupFill("product_name", ["product_category"], by_product, "_p_"),
            GroupFill("customer_id", CUSTOMER_MODE_COLUMNS, by_customer, "_c_"),
        ],
    )
    return filled.select("_seq", *CUSTOMER_MODE_COLUMNS, "product_category")


def fill_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers from the exact median of their group (customer, category, product, channel)."""
    lines = standardized(spark, data_dir, "customer_id", "product_name", "product_category", "channel", *GLOBAL_MEDIAN_COLUMNS)
    lines = materialize(lines, "standardized-lines")
    groups = {
        "channel": ["discount_pct"],
        "product_category": ["quantity", "rating"],
        "product_name": ["unit_price"],
        "customer_id": ["age"],
    }
    fills = [
        GroupFill(key, columns, materialize(group_statistics(lines, key, medians=columns, prefix="_g_"), f"{key}-medians"), "_g_")
        for key, columns in groups.items()
    ]
    return fill_by_groups(lines, fills).select("_seq", *GLOBAL_MEDIAN_COLUMNS)


def fill_global_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = standardized(spark, data_dir, *GLOBAL_MODE_COLUMNS)
    return fill_by_table(lines, modes=GLOBAL_MODE_COLUMNS).select("_seq", *GLOBAL_MODE_COLUMNS)


def fill_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = standardized(spark, data_dir, *GLOBAL_MEDIAN_COLUMNS)
    return fill_by_table(lines, medians=GLOBAL_MEDIAN_COLUMNS)


def impute_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fill of the cascade in its fixed order; unrounded."""
    filled = cascade(standardized(spark, data_dir), city_states(spark, data_dir))
    return filled.select(*CASCADE_COLUMNS)


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated lines that have both ids and both dates.

    The four required values are never filled, so the kept set is the same
    before and after imputation; the cleaning job still filters last.
    """
    kept = dedup_by_key(order_rows(spark, data_dir), "order_id")
    lines = kept.select(
        "_seq",
        null_if_missing("order_id").alias("order_id"),
        null_if_missing("customer_id").alias("customer_id"),
        parse_mixed_date("order_date").alias("order_date"),
        parse_mixed_date("signup_date").alias("signup_date"),
    )
    return keep_complete(lines)

# SQL twins (DuckDB, over views named like the tables) ---------------------

IMPUTE_CASCADE_SQL = (
    "WITH "
    + cascade_ctes_sql()
    + """
SELECT _seq, customer_name, gender, age, city, state, customer_tier, product_category, quantity, unit_price,
       discount_pct, payment_method, channel, rating, returned FROM filled"""
)

FILL_STATE_FROM_CITY_SQL = "WITH " + standardized_ctes_sql() + """
SELECT std._seq, std.city, coalesce(std.state, cs.state) AS state FROM std LEFT JOIN cs ON std.city = cs.city"""


def _fill_group_mode_sql() -> str:

    ctes = [f"m_{c} AS ({S.mode_of('std', 'customer_id', c)})" for c in CUSTOMER_MODE_COLUMNS]
    ctes.append(f"m_cat AS ({S.mode_of('std', 'product_name', 'product_category')})")
    cols = ", ".join(f"coalesce(std.{c}, m_{c}.v) AS {c}" for c in CUSTOMER_MODE_COLUMNS)
    joins = " ".join(f"LEFT JOIN m_{c} ON std.customer_id = m_{c}.customer_id" for c in CUSTOMER_MODE_COLUMNS)
    return (
        "WITH " + standardized_ctes_sql() + ",\n" + ",\n".join(ctes)
        + f"\nSELECT std._seq, {cols}, coalesce(std.product_category, m_cat.v) AS product_category FROM std {joins} "
        + "LEFT JOIN m_cat ON std.product_name = m_cat.product_name"
    )


FILL_GROUP_MODE_SQL = _fill_group_mode_sql()


def _fill_group_median_sql() -> str:

    groups = {"age": "customer_id", "quantity": "product_category", "unit_price": "product_name", "discount_pct": "channel", "rating": "product_category"}
    ctes = [f"g_{c} AS ({S.median_of('std', k, c)})" for c, k in groups.items()]
    cols = ", ".join(f"coalesce(std.{c}, g_{c}.v) AS {c}" for c in groups)
    joins = " ".join(f"LEFT JOIN g_{c} ON std.{k} = g_{c}.{k}" for c, k in groups.items())
    return "WITH " + standardized_ctes_sql() + ",\n" + ",\n".join(ctes) + f"\nSELECT std._seq, {cols} FROM std {joins}"


FILL_GROUP_MEDIAN_SQL = _fill_group_median_sql()


def _fill_table_sql(columns, kind: str) -> str:

    build = S.mode_of if kind == "mode" else S.median_of
    ctes = [f"t_{c} AS ({build('std', None, c)})" for c in columns]
    cols = ", ".join(f"coalesce(std.{c}, (SELECT v FROM t_{c})) AS {c}" for c in columns)
    return "WITH " + standardized_ctes_sql() + ",\n" + ",\n".join(ctes) + f"\nSELECT std._seq, {cols} FROM std"


FILL_GLOBAL_MODE_SQL = _fill_table_sql(("city", "payment_method", "channel", "customer_tier", "gender"), "mode")
FILL_GLOBAL_MEDIAN_SQL = _fill_table_sql(("age", "quantity", "unit_price", "discount_pct", "rating"), "median")

DROP_MISSING_REQUIRED_SQL = "WITH " + standardized_ctes_sql() + """
SELECT _seq, order_id, customer_id, order_date, signup_date FROM std
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND signup_date IS NOT NULL"""

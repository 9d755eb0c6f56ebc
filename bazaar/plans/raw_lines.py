"""Per-line cleaning jobs over the raw order export.

Each job reads ``order_rows`` from a data folder and returns a DataFrame;
together they are the individual steps that ``clean_orders`` chains. They
are narrow (no shuffle) except the deduplication jobs and the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions import dates as dt
from bazaar.functions import numbers as num
from bazaar.functions import sql as S
from bazaar.functions import text as tx
from bazaar.operators import dedup
from bazaar.operators.canonical import canonicalize
from bazaar.plans.cleaning import age_group, order_amounts
from bazaar.sources.tables import order_rows, value_aliases


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rows(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: nulls, missing tokens and their sum, over all rows."""
    raw = order_rows(spark, data_dir)
    aggs = []
    for c in R.RAW_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isin(*tx.MISSING_TOKENS)).alias(f"{c}__token"),
        ]
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n"), F.col(f"{c}__token").alias("t")) for c in R.RAW_COLUMNS]
    long = wide.select(F.inline(F.array(*rows)))
    return long.select(
        "column_name",
        F.col("n").cast("bigint").alias("null_values"),
        F.col("t").cast("bigint").alias("token_values"),
        (F.col("n") + F.col("t")).cast("bigint").alias("missing"),
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line of every group of lines equal in all 19 raw columns."""
    return dedup.dedup_exact(raw_lines(spark, data_dir), R.RAW_COLUMNS)


def dedup_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line (smallest ``_seq``) of each raw order id."""
    return dedup.dedup_by_key(raw_lines(spark, data_dir), "order_id")


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_counts(order_rows(spark, data_dir), R.RAW_COLUMNS, "order_id")


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return raw.select("_seq", *[tx.normalize_whitespace(c).alias(c) for c in R.NAME_COLUMNS])


def normalize_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return raw.select("_seq", *[tx.match_key(c).alias(c) for c in R.KEY_COLUMNS])


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir).select("_seq", *R.CATEGORY_COLUMNS)
    return canonicalize(raw, value_aliases(spark, data_dir), R.CATEGORY_COLUMNS)


def returned_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_seq`` and the returned flag as 1, 0 or null, for every raw line."""
    raw = raw_lines(spark, data_dir).select("_seq", R.FLAG_COLUMN)
    flags = canonicalize(raw, value_aliases(spark, data_dir), [R.FLAG_COLUMN])
    return flags.select("_seq", F.col(R.FLAG_COLUMN).try_cast("bigint").alias(R.FLAG_COLUMN))


def parse_returned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return returned_flags(spark, data_dir)


def fill_returned_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unknown return flag counts as not returned."""
    flags = returned_flags(spark, data_dir)
    return flags.select("_seq", F.coalesce(F.col("returned"), F.lit(0).cast("bigint")).alias("returned"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return raw.select("_seq", *[num.coerce_number(c).alias(c) for c in R.NUMERIC_COLUMNS])


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return raw.select("_seq", *[dt.parse_mixed_date(c).alias(c) for c in R.DATE_COLUMNS])


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return raw.select("_seq", *[num.extract_number(c).alias(c) for c in R.NUMERIC_COLUMNS])


def validated_numbers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "_seq", *[num.within(num.extract_number(c), lo, hi).alias(c) for c, (lo, hi) in R.NUMERIC_RANGES.items()]
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_numbers(raw_lines(spark, data_dir))


def rounded_numbers(raw: DataFrame, *keep: str) -> DataFrame:
    """Validated numbers of each line rounded half to even (no filling)."""
    out = [F.col("_seq"), *[F.col(k) for k in keep]]
    for c, (lo, hi) in R.NUMERIC_RANGES.items():
        r = num.round_even(num.within(num.extract_number(c), lo, hi), R.ROUNDING[c])
        out.append((r.cast("bigint") if c in R.INTEGER_COLUMNS else r).alias(c))
    return raw.select(*out)


def round_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated numbers rounded half to even; age and quantity as bigint."""
    raw = raw_lines(spark, data_dir).select("_seq", R.FLAG_COLUMN, *R.NUMERIC_COLUMNS)
    flagged = canonicalize(raw, value_aliases(spark, data_dir), [R.FLAG_COLUMN])
    rounded = rounded_numbers(flagged, R.FLAG_COLUMN)
    return rounded.select("_seq", *R.NUMERIC_COLUMNS, F.col(R.FLAG_COLUMN).try_cast("bigint").alias(R.FLAG_COLUMN))


def order_amounts_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """gross, discount and net amount of each raw line, without filling."""
    amounts = order_amounts(rounded_numbers(raw_lines(spark, data_dir)))
    return amounts.select("_seq", "gross_amount", "discount_amount", "net_amount")


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    ages = rounded_numbers(raw_lines(spark, data_dir)).select("_seq", "age")
    return ages.withColumn("age_group", age_group())


def order_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return raw.select("_seq", dt.month_key(dt.parse_mixed_date("order_date")).alias("order_month"))


# SQL twins (DuckDB, over views named like the tables) ---------------------

_RAW = ", ".join(R.RAW_COLUMNS)
_BOOK = "_seq, " + _RAW + ", source_file, batch_id, ingested_at"

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values, "
    f"CAST(count(*) FILTER (WHERE {c} IN {S.TOKENS}) AS BIGINT) AS token_values, "
    f"CAST(count(*) FILTER (WHERE {S.is_missing(c)}) AS BIGINT) AS missing FROM order_rows"
    for c in R.RAW_COLUMNS
)

DEDUP_EXACT_SQL = f"""
SELECT {_BOOK} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(S.null_if_missing(c) for c in R.RAW_COLUMNS)} ORDER BY _seq) AS _rn
  FROM order_rows) WHERE _rn = 1
"""

KEPT_LINES_SQL = f"""
SELECT {_BOOK} FROM (
  SELECT *, row_number() OVER (PARTITION BY {S.null_if_missing("order_id")} ORDER BY _seq) AS _rn
  FROM order_rows) WHERE _rn = 1
"""
DEDUP_BY_ORDER_ID_SQL = KEPT_LINES_SQL

DUPLICATE_COUNTS_SQL = f"""
WITH g AS (
  SELECT {", ".join(S.null_if_missing(c) + " AS " + c for c in R.RAW_COLUMNS)}, count(*) AS n
  FROM order_rows GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_duplicates,
       CAST(count(*) - (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS key_duplicates,
       CAST(count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS kept_rows
FROM g
"""

NORMALIZE_WHITESPACE_SQL = f"""
SELECT _seq, {S.normalize("customer_name")} AS customer_name, {S.normalize("product_name")} AS product_name FROM order_rows
"""

NORMALIZE_MATCH_KEY_SQL = "SELECT _seq, " + ", ".join(f"{S.match_key(c)} AS {c}" for c in R.KEY_COLUMNS) + " FROM order_rows"

CANONICALIZE_VALUES_SQL = (
    "SELECT _seq, " + ", ".join(f"{S.vocabulary_lookup(c, c)} AS {c}" for c in R.CATEGORY_COLUMNS) + " FROM order_rows"
)

_FLAG = f"TRY_CAST({S.vocabulary_lookup('returned', 'returned')} AS BIGINT)"
PARSE_RETURNED_FLAG_SQL = f"SELECT _seq, {_FLAG} AS returned FROM order_rows"
FILL_RETURNED_DEFAULT_SQL = f"SELECT _seq, CAST(coalesce({_FLAG}, 0) AS BIGINT) AS returned FROM order_rows"

COERCE_NUMERIC_SQL = "SELECT _seq, " + ", ".join(f"{S.coerce_number(c)} AS {c}" for c in R.NUMERIC_COLUMNS) + " FROM order_rows"

PARSE_MIXED_DATES_SQL = "SELECT _seq, " + ", ".join(f"{S.parse_date(c)} AS {c}" for c in R.DATE_COLUMNS) + " FROM order_rows"

EXTRACT_NUMBERS_SQL = "SELECT _seq, " + ", ".join(f"{S.extract_number(c)} AS {c}" for c in R.NUMERIC_COLUMNS) + " FROM order_rows"


def _valid(c: str) -> str:
    lo, hi = R.NUMERIC_RANGES[c]
    return S.within(S.extract_number(c), lo, hi)


def _rounded(c: str) -> str:
    r = S.round_even(_valid(c), R.ROUNDING[c])
    return f"CAST({r} AS BIGINT)" if c in R.INTEGER_COLUMNS else r


NULL_OUT_OF_RANGE_SQL = "SELECT _seq, " + ", ".join(f"{_valid(c)} AS {c}" for c in R.NUMERIC_COLUMNS) + " FROM order_rows"

ROUND_AND_CAST_SQL = (
    "SELECT _seq, " + ", ".join(f"{_rounded(c)} AS {c}" for c in R.NUMERIC_COLUMNS) + f", {_FLAG} AS returned FROM order_rows"
)

ORDER_AMOUNTS_SQL = f"""
WITH r AS (SELECT _seq, {_rounded("quantity")} AS quantity, {_rounded("unit_price")} AS unit_price,
                  {_rounded("discount_pct")} AS discount_pct FROM order_rows),
g AS (SELECT _seq, discount_pct, {S.round_even("quantity * unit_price", 2)} AS gross_amount FROM r),
d AS (SELECT _seq, gross_amount, {S.round_even("gross_amount * discount_pct / 100.0", 2)} AS discount_amount FROM g)
SELECT _seq, gross_amount, discount_amount, {S.round_even("gross_amount - discount_amount", 2)} AS net_amount FROM d
"""


def age_band_sql(x: str) -> str:
    bounds = [lo for lo, _ in R.AGE_BANDS] + [R.AGE_BANDS_END]
    cases = " ".join(f"WHEN {x} >= {lo} AND {x} < {hi} THEN '{label}'" for (lo, label), hi in zip(R.AGE_BANDS, bounds[1:]))
    return f"(CASE {cases} END)"


AGE_BANDS_SQL = f"""
WITH r AS (SELECT _seq, {_rounded("age")} AS age FROM order_rows)
SELECT _seq, age, {age_band_sql("age")} AS age_group FROM r
"""

ORDER_MONTH_KEY_SQL = f"SELECT _seq, strftime({S.parse_date('order_date')}, '%Y-%m') AS order_month FROM order_rows"

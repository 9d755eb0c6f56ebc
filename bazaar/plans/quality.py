"""Data-quality reports over the raw order lines.

They explain what cleaning rejects and why: per-column rejection reasons,
labels missing from the vocabularies, customers whose attributes disagree,
and how late each load batch arrives. Each is one aggregate over the raw
lines (or the first line per order), with the vocabulary joined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions import sql as S
from bazaar.functions.dates import parse_mixed_date
from bazaar.functions.numbers import cents_to_amount, extract_number, to_cents
from bazaar.functions.text import is_missing, match_key, null_if_missing
from bazaar.operators.canonical import canonicalize, lookup_key, lookup_table
from bazaar.operators.dedup import dedup_by_key
from bazaar.plans.clean_orders import clean_orders
from bazaar.plans.cleaning import clean_ctes_sql
from bazaar.plans.raw_lines import KEPT_LINES_SQL
from bazaar.session import materialize
from bazaar.sources.tables import order_rows, value_aliases

DAY_MICROS = 86_400_000_000


def _stack(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) rows, one per cell of ``columns``."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))


def rejection_reasons(kept: DataFrame, aliases: DataFrame) -> DataFrame:
    """(column_name, reason, rows) over the 17 raw columns other than the ids.

    Cells are unpivoted by kind (label, date, number, name), so each rule is
    written once and every label needs only one vocabulary join.
    """
    missing = F.when(is_missing("value"), F.lit("missing"))

    labels = _stack(kept, R.KEY_COLUMNS)
    table = lookup_table(aliases, kept)
    probe = lookup_key(F.col("column_name"), match_key(F.col("value")))
    labels = labels.join(table, probe == table["lookup_key"], "left")
    label_reason = missing.when(F.col("canonical").isNull(), F.lit("unmapped"))

    dates = _stack(kept, R.DATE_COLUMNS)
    date_reason = missing.when(parse_mixed_date(F.col("value")).isNull(), F.lit("unparsed"))

    nums = _stack(kept, R.NUMERIC_COLUMNS).withColumn("_x", extract_number(F.col("value")))
    low = F.create_map(*[e for c, (lo, _) in R.NUMERIC_RANGES.items() for e in (F.lit(c), F.lit(lo))])
    high = F.create_map(*[e for c, (_, hi) in R.NUMERIC_RANGES.items() for e in (F.lit(c), F.lit(hi))])
    in_range = F.col("_x").between(low[F.col("column_name")], high[F.col("column_name")])
    num_reason = missing.when(F.col("_x").isNull(), F.lit("unparsed")).when(~in_range, F.lit("out_of_range"))

    names = _stack(kept, R.NAME_COLUMNS)
    reasons = (
        labels.select("column_name", label_reason.alias("reason"))
        .unionByName(dates.select("column_name", date_reason.alias("reason")))
        .unionByName(nums.select("column_name", num_reason.alias("reason")))
        .unionByName(names.select("column_name", missing.alias("reason")))
    )
    return reasons.where(F.col("reason").isNotNull()).groupBy("column_name", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def rejected_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = dedup_by_key(order_rows(spark, data_dir), "order_id")
    columns = [c for c in R.RAW_COLUMNS if c not in ("order_id", "customer_id")]
    kept = materialize(kept.select(*columns), "first-lines")  # read once per kind of cell
    return rejection_reasons(kept, value_aliases(spark, data_dir))


def unmapped(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct match keys that no alias of the column's vocabulary matches."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in R.KEY_COLUMNS]
    stacked = raw.select(F.inline(F.array(*entries))).where(~is_missing("value"))
    keyed = stacked.select("column_name", "value", match_key(F.col("value")).alias("match_key"))
    table = lookup_table(aliases, keyed)
    missing = keyed.join(table, lookup_key(F.col("column_name"), F.col("match_key")) == table["lookup_key"], "left_anti")
    return missing.groupBy("column_name", "match_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("value").alias("example")
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped(order_rows(spark, data_dir), value_aliases(spark, data_dir))


CONFLICT_COLUMNS = {"gender": "n_gender", "city": "n_city", "state": "n_state", "customer_tier": "n_tier"}


def attribute_conflicts(kept: DataFrame, aliases: DataFrame) -> DataFrame:
    lines = kept.select(null_if_missing("customer_id").alias("customer_id"), *CONFLICT_COLUMNS).where(F.col("customer_id").isNotNull())
    lines = canonicalize(lines, aliases, list(CONFLICT_COLUMNS))
    counts = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        *[F.count_distinct(c).cast("bigint").alias(n) for c, n in CONFLICT_COLUMNS.items()],
    )
    conflict = None
    for n in CONFLICT_COLUMNS.values():
        cond = F.col(n) >= 2
        conflict = cond if conflict is None else conflict | cond
    return counts.where(conflict)


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = dedup_by_key(order_rows(spark, data_dir), "order_id")
    return attribute_conflicts(kept, value_aliases(spark, data_dir))


def wall_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(DAY_MICROS) + seconds.cast("bigint") * F.lit(1_000_000)


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Per load batch: lines, unparsed order dates, late and very late lines, max lag."""
    order_ts = parse_mixed_date("order_date")
    lag = F.unix_micros(F.col("ingested_at")) - wall_micros(order_ts)
    lines = raw.select("batch_id", lag.alias("lag"))
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("lag").isNull()).cast("bigint").alias("unparsed_dates"),
        F.count_if(F.col("lag") > F.lit(7 * DAY_MICROS)).cast("bigint").alias("late_lines"),
        F.count_if(F.col("lag") > F.lit(30 * DAY_MICROS)).cast("bigint").alias("very_late_lines"),
        F.floor(F.max("lag") / F.lit(float(DAY_MICROS))).cast("bigint").alias("max_lag_days"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lags(order_rows(spark, data_dir))


# SQL twins (DuckDB, over views named like the tables) ---------------------


def _reason_sql(c: str) -> str:
    r = f"WHEN {S.is_missing(c)} THEN 'missing'"
    if c in R.KEY_COLUMNS:
        r += f" WHEN {S.vocabulary_lookup(c, c)} IS NULL THEN 'unmapped'"
    elif c in R.DATE_COLUMNS:
        r += f" WHEN {S.parse_date(c)} IS NULL THEN 'unparsed'"
    elif c in R.NUMERIC_RANGES:
        lo, hi = R.NUMERIC_RANGES[c]
        x = S.extract_number(c)
        r += f" WHEN {x} IS NULL THEN 'unparsed' WHEN NOT ({x} BETWEEN {lo!r} AND {hi!r}) THEN 'out_of_range'"
    return f"(CASE {r} END)"


REJECTED_VALUE_COUNTS_SQL = (
    f"WITH kept AS ({KEPT_LINES_SQL}), reasons AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_reason_sql(c)} AS reason FROM kept"
        for c in R.RAW_COLUMNS
        if c not in ("order_id", "customer_id")
    )
    + ")\nSELECT column_name, reason, CAST(count(*) AS BIGINT) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY column_name, reason"
)

UNMAPPED_VALUES_SQL = (
    "WITH stacked AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM order_rows WHERE NOT {S.is_missing(c)}" for c in R.KEY_COLUMNS)
    + f"), keyed AS (SELECT column_name, value, {S.match_key('value')} AS match_key FROM stacked)\n"
    + "SELECT column_name, match_key, CAST(count(*) AS BIGINT) AS rows, min(value) AS example FROM keyed k\n"
    + "WHERE NOT EXISTS (SELECT 1 FROM value_aliases va WHERE va.vocabulary = k.column_name AND va.alias = k.match_key)\n"
    + "GROUP BY column_name, match_key"
)

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = (
    f"WITH kept AS ({KEPT_LINES_SQL}), c AS (SELECT {S.null_if_missing('customer_id')} AS customer_id, "
    + ", ".join(f"{S.vocabulary_lookup(c, c)} AS {c}" for c in CONFLICT_COLUMNS)
    + " FROM kept), n AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, "
    + ", ".join(f"CAST(count(DISTINCT {c}) AS BIGINT) AS {n}" for c, n in CONFLICT_COLUMNS.items())
    + " FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id)\nSELECT * FROM n WHERE "
    + " OR ".join(f"{n} >= 2" for n in CONFLICT_COLUMNS.values())
)

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (SELECT batch_id, epoch_us(ingested_at) - epoch_us({S.parse_date('order_date')}) AS lag FROM order_rows)
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE lag IS NULL) AS BIGINT) AS unparsed_dates,
       CAST(count(*) FILTER (WHERE lag > {7 * DAY_MICROS}) AS BIGINT) AS late_lines, CAST(count(*) FILTER (WHERE lag > {30 * DAY_MICROS}) AS BIGINT) AS very_late_lines,
       CAST(floor(max(lag) / {float(DAY_MICROS)!r}) AS BIGINT) AS max_lag_days
FROM l GROUP BY batch_id
"""


def alias_coverage(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per vocabulary alias: raw lines whose match key equals it (0 when unused)."""
    stacked = _stack(raw, R.KEY_COLUMNS).where(~is_missing("value"))
    keyed = stacked.groupBy(lookup_key(F.col("column_name"), match_key(F.col("value"))).alias("lookup_key")).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    vocab = aliases.select("vocabulary", "alias", "canonical").distinct()
    vocab = vocab.withColumn("lookup_key", lookup_key(F.col("vocabulary"), F.col("alias")))
    joined = vocab.join(keyed, "lookup_key", "left")
    return joined.select(
        "vocabulary", "alias", "canonical", F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each alias of each vocabulary is used by the raw lines."""
    return alias_coverage(order_rows(spark, data_dir), value_aliases(spark, data_dir))


VOCABULARY_COVERAGE_SQL = (
    "WITH stacked AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM order_rows WHERE NOT {S.is_missing(c)}" for c in R.KEY_COLUMNS)
    + f"), keyed AS (SELECT column_name, {S.match_key('value')} AS match_key, count(*) AS n FROM stacked GROUP BY ALL),\n"
    + "va AS (SELECT DISTINCT vocabulary, alias, canonical FROM value_aliases)\n"
    + "SELECT va.vocabulary, va.alias, va.canonical, CAST(coalesce(keyed.n, 0) AS BIGINT) AS lines\n"
    + "FROM va LEFT JOIN keyed ON keyed.column_name = va.vocabulary AND keyed.match_key = va.alias"
)


def late_revenue(clean: DataFrame, kept: DataFrame) -> DataFrame:
    """Per order month: revenue in all, and of orders that arrived over 7 and over 30 days late.

    ``kept`` holds the raw line that each clean order was made from.
    """
    arrivals = kept.select(null_if_missing("order_id").alias("order_id"), "ingested_at")
    orders = clean.select("order_id", "order_month", "order_date", to_cents("net_amount").alias("_cents")).join(arrivals, "order_id")
    lag = F.unix_micros("ingested_at") - wall_micros(F.col("order_date"))

    def revenue(days: int | None) -> Column:
        cents = F.col("_cents") if days is None else F.when(lag > F.lit(days * DAY_MICROS), F.col("_cents"))
        return cents_to_amount(F.coalesce(F.sum(cents), F.lit(0)))

    return orders.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        revenue(None).alias("revenue"),
        revenue(7).alias("late_revenue"),
        revenue(30).alias("very_late_revenue"),
    )


def late_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's revenue a report would miss a week, or a month, after the orders."""
    return late_revenue(clean_orders(spark, data_dir), dedup_by_key(order_rows(spark, data_dir), "order_id"))


LATE_LINE_IMPACT_SQL = (
    "WITH "
    + clean_ctes_sql()
    + f""",
first_lines AS ({KEPT_LINES_SQL}),
lagged AS (SELECT c.order_month, {S.to_cents('c.net_amount')} AS cents, epoch_us(l.ingested_at) - epoch_us(c.order_date) AS lag
  FROM clean c JOIN first_lines l ON c.order_id = l.order_id)
SELECT order_month, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100.0 AS revenue,
  CAST(coalesce(sum(cents) FILTER (WHERE lag > {7 * DAY_MICROS}), 0) AS DOUBLE) / 100.0 AS late_revenue,
  CAST(coalesce(sum(cents) FILTER (WHERE lag > {30 * DAY_MICROS}), 0) AS DOUBLE) / 100.0 AS very_late_revenue
FROM lagged GROUP BY order_month"""
)

"""Cleaning: raw order lines to the 24-column clean order table.

Stages (each a DataFrame transformation, planned and optimised by Spark):

1. keep the first line of each raw order id (``dedup_by_key``);
2. standardise names, labels, flags, dates and numbers with native
   expressions and broadcast vocabulary joins (one narrow stage);
3. impute in the fixed cascade order. The cascade is batched by what each
   statistic depends on rather than chained fill by fill:

   * level 1: all per-customer and per-product statistics, one aggregate
     per key, joined skew-aware to the lines that miss a value;
   * level 2: city per state, medians per category and per channel;
   * level 3: table-wide modes and medians.

   Levels 2 and 3 are read off one stacked value histogram of the level-1
   result, so they cost one extra scan however many columns they cover;
4. drop lines lacking ids or dates (after imputation, so dropped lines
   still count in every statistic), round, derive amounts and labels.

The standardised lines, the per-key statistics and the level-1 result are
written under the session's checkpoint folder and read back, which cuts
lineage for the several passes that read them. The first two are removed once
the level-1 result is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions.dates import month_key, parse_mixed_date
from bazaar.functions.numbers import band_label, extract_number, round_even, within
from bazaar.functions.text import normalize_whitespace, null_if_missing
from bazaar.operators.canonical import canonicalize
from bazaar.operators.dedup import dedup_by_key
from bazaar.operators.impute import (
    GroupFill,
    Histogram,
    fill_by_groups,
    group_statistics,
    histogram_median,
    histogram_mode,
    one_row,
    refill_histogram,
    stacked_value_counts,
)
from bazaar.operators.joins import broadcast_rows_limit, has_at_most
from bazaar.session import materialize, release

CUSTOMER_MODE_COLUMNS = (
    "customer_name",
    "gender",
    "city",
    "state",
    "customer_tier",
    "payment_method",
    "channel",
    "returned",
)


def standardize(lines: DataFrame, aliases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Standardise raw lines (no deduplication, no filling): ``_seq`` and ``columns``, or all of them.

    ids: missing tokens become null, other text is kept exactly; names:
    white space normalised; labels: canonical through ``aliases``;
    returned: 1/0 through the 'returned' vocabulary; dates: parsed day
    first; numbers: first number in the text, null outside its range.

    The vocabulary joins run on the plain raw columns and every other rule
    is applied in one projection after them, so the plan stays small. Spark
    keeps a join whose label nobody reads, so ask only for the columns needed.
    """
    rules = {c: null_if_missing(c) for c in ("order_id", "customer_id")}
    rules |= {c: normalize_whitespace(c) for c in R.NAME_COLUMNS}
    rules |= {c: F.col(c) for c in R.CATEGORY_COLUMNS}
    rules[R.FLAG_COLUMN] = F.col(R.FLAG_COLUMN).try_cast("bigint")
    rules |= {c: parse_mixed_date(c) for c in R.DATE_COLUMNS}
    rules |= {c: extract_number(c) for c in R.NUMERIC_RANGES}
    wanted = [c for c in rules if columns is None or c in columns]
    labelled = canonicalize(lines.select("_seq", *wanted), aliases, [c for c in R.KEY_COLUMNS if c in wanted])
    return validated(labelled.select("_seq", *[rules[c].alias(c) for c in wanted]))


def validated(numbers: DataFrame) -> DataFrame:
    """Null the order numbers outside their ranges.

    A range check uses its number three times, so the numbers are read from
    their texts in a projection of their own, once each.
    """
    ranges = R.NUMERIC_RANGES
    return numbers.select(*[within(c, *ranges[c]).alias(c) if c in ranges else F.col(c) for c in numbers.columns])


def standardized_lines(raw: DataFrame, aliases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The lines kept by ``dedup_by_key(order_id)``, standardised."""
    return standardize(dedup_by_key(raw, "order_id"), aliases, columns)


class CityStates:
    """State of each canonical city, joined map-side once its size is checked."""

    def __init__(self, city_states: DataFrame):
        self.table = city_states.select("city", "state").dropDuplicates(["city"])
        self.small = has_at_most(self.table, broadcast_rows_limit(city_states))

    def state_of(self, df: DataFrame, city_col: str, out_col: str) -> DataFrame:
        lookup = self.table.select(F.col("city").alias("_lookup_city"), F.col("state").alias(out_col))
        if self.small:
            lookup = F.broadcast(lookup)
        return df.join(lookup, df[city_col] == lookup["_lookup_city"], "left").drop("_lookup_city")

    def fill_state(self, df: DataFrame, city_col: str = "city", state_col: str = "state") -> DataFrame:
        """Fill a null state from the row's city; never overwrite a given state."""
        cols = df.columns
        joined = self.state_of(df, city_col, "_state_of_city")
        return joined.select(
            *[F.coalesce(F.col(c), F.col("_state_of_city")).alias(c) if c == state_col else F.col(c) for c in cols]
        )


def _fill(col: str, *sources: str) -> F.Column:
    return F.coalesce(F.col(col), *[F.col(s) for s in sources]).alias(col)


def impute_cascade(std: DataFrame, city_states: DataFrame, *, checkpoint: bool = True) -> DataFrame:
    """All fills of the cascade, in order; one row per standardised line.

    Every statistic sees all earlier fills and all lines, including lines
    dropped later for missing ids or dates. Numbers are left unrounded.
    """
    cs = CityStates(city_states)
    keep = materialize if checkpoint else (lambda df, _label: df)

    # Step 1: state from city; the standardised lines are written once here.
    lines = keep(cs.fill_state(std), "standardized-lines")

    # Steps 2, 5 and 6 for per-customer and per-product keys: one aggregate each.
    by_customer = keep(
        group_statistics(lines, "customer_id", CUSTOMER_MODE_COLUMNS, ["age"], prefix="_c_"), "customer-stats"
    )
    by_product = keep(
        group_statistics(lines, "product_name", ["product_category"], ["unit_price"], prefix="_p_"), "product-stats"
    )
    level1 = fill_by_groups(
        lines,
        [
            GroupFill("product_name", ["product_category", "unit_price"], by_product, "_p_"),
            GroupFill("customer_id", [*CUSTOMER_MODE_COLUMNS, "age"], by_customer, "_c_"),
        ],
        checkpoint=checkpoint,
    )
    # Step 3: state from the (now filled) city. Written, so that the joins run once for both later passes.
    level1 = keep(cs.fill_state(level1), "level-1-lines")
    release(lines, by_customer, by_product)

    # Steps 4, 6 (few-valued keys) and 7 from one stacked histogram.
    counts = keep(
        stacked_value_counts(
            level1,
            [
                Histogram("city_by_state", F.col("city"), False, F.col("state")),
                Histogram("quantity_by_category", F.col("quantity"), True, F.col("product_category")),
                Histogram("rating_by_category", F.col("rating"), True, F.col("product_category")),
                Histogram("discount_by_channel", F.col("discount_pct"), True, F.col("channel")),
                Histogram("payment_method", F.col("payment_method"), False),
                Histogram("channel", F.col("channel"), False),
                Histogram("customer_tier", F.col("customer_tier"), False),
                Histogram("gender", F.col("gender"), False),
                Histogram("age", F.col("age"), True),
                Histogram("unit_price", F.col("unit_price"), True),
            ],
        ),
        "cascade-histograms",
    )
    city_by_state = histogram_mode(counts, "city_by_state", by_key=True)
    quantity_by_category = histogram_median(counts, "quantity_by_category", by_key=True)
    rating_by_category = histogram_median(counts, "rating_by_category", by_key=True)
    discount_by_channel = histogram_median(counts, "discount_by_channel", by_key=True)
    table = one_row(
        {
            "_t_city": histogram_mode(refill_histogram(counts, "city_by_state", city_by_state, False, bounded=True), "city_by_state"),
            "_t_payment_method": histogram_mode(counts, "payment_method"),
            "_t_channel": histogram_mode(counts, "channel"),
            "_t_customer_tier": histogram_mode(counts, "customer_tier"),
            "_t_gender": histogram_mode(counts, "gender"),
            "_t_age": histogram_median(counts, "age"),
            "_t_quantity": histogram_median(
                refill_histogram(counts, "quantity_by_category", quantity_by_category, True, bounded=True), "quantity_by_category"
            ),
            "_t_unit_price": histogram_median(counts, "unit_price"),
            "_t_discount_pct": histogram_median(
                refill_histogram(counts, "discount_by_channel", discount_by_channel, True, bounded=True), "discount_by_channel"
            ),
            "_t_rating": histogram_median(
                refill_histogram(counts, "rating_by_category", rating_by_category, True, bounded=True), "rating_by_category"
            ),
        }
    )

    # Level-2 tables are keyed by canonical labels, so their size is bounded
    # by the vocabulary; the table-wide statistics are a single row.
    def keyed(stats: DataFrame, key_name: str, value_name: str) -> DataFrame:
        return F.broadcast(stats.select(F.col("key").alias(key_name), F.col("value").alias(value_name)))

    filled = (
        level1.join(keyed(city_by_state, "_k_state", "_s_city"), F.col("state") == F.col("_k_state"), "left")
        .join(keyed(quantity_by_category, "_k_cat_q", "_s_quantity"), F.col("product_category") == F.col("_k_cat_q"), "left")
        .join(keyed(rating_by_category, "_k_cat_r", "_s_rating"), F.col("product_category") == F.col("_k_cat_r"), "left")
        .join(keyed(discount_by_channel, "_k_channel", "_s_discount_pct"), F.col("channel") == F.col("_k_channel"), "left")
        .crossJoin(F.broadcast(table))
    )
    filled = filled.select(
        "_seq",
        "order_id",
        "customer_id",
        "customer_name",
        _fill("gender", "_t_gender"),
        _fill("age", "_t_age"),
        _fill("city", "_s_city", "_t_city"),
        "state",
        _fill("customer_tier", "_t_customer_tier"),
        "signup_date",
        "order_date",
        "product_name",
        "product_category",
        _fill("quantity", "_s_quantity", "_t_quantity"),
        _fill("unit_price", "_t_unit_price"),
        _fill("discount_pct", "_s_discount_pct", "_t_discount_pct"),
        _fill("payment_method", "_t_payment_method"),
        _fill("channel", "_t_channel"),
        _fill("rating", "_s_rating", "_t_rating"),
        F.coalesce(F.col("returned"), F.lit(0).cast("bigint")).alias("returned"),
    )
    # Step 7 ends with state from the final city.
    return cs.fill_state(filled)


def drop_missing_required(df: DataFrame) -> DataFrame:
    cond = None
    for c in R.REQUIRED_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def round_and_cast(df: DataFrame) -> DataFrame:
    """Round half to even at each column's decimals; counts become bigint."""
    out = []
    for c in df.columns:
        if c in R.ROUNDING:
            r = round_even(F.col(c), R.ROUNDING[c])
            out.append((r.cast("bigint") if c in R.INTEGER_COLUMNS else r).alias(c))
        elif c == R.FLAG_COLUMN:
            out.append(F.col(c).cast("bigint").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def order_amounts(df: DataFrame) -> DataFrame:
    """gross, discount and net amount, each rounded before the next uses it."""
    gross = round_even(F.col("quantity") * F.col("unit_price"), 2)
    df = df.withColumn("gross_amount", gross)
    df = df.withColumn("discount_amount", round_even(F.col("gross_amount") * F.col("discount_pct") / F.lit(100.0), 2))
    return df.withColumn("net_amount", round_even(F.col("gross_amount") - F.col("discount_amount"), 2))


def age_group(c: str = "age") -> F.Column:
    return band_label(c, R.AGE_BANDS, R.AGE_BANDS_END)


def finish_clean(filled: DataFrame) -> DataFrame:
    """Drop incomplete lines, round, derive amounts, band and month; 24 columns."""
    df = order_amounts(round_and_cast(drop_missing_required(filled)))
    df = df.withColumn("age_group", age_group()).withColumn("order_month", month_key("order_date"))
    return df.select(*R.CLEAN_COLUMNS)


def clean_orders_table(raw: DataFrame, aliases: DataFrame, city_states: DataFrame, *, checkpoint: bool = True) -> DataFrame:
    """The whole cleaning job as one DataFrame: one row per surviving order."""
    return finish_clean(impute_cascade(standardized_lines(raw, aliases), city_states, checkpoint=checkpoint))


# SQL twins (DuckDB, over views named like the tables) ---------------------


def standardized_select_sql() -> str:
    from bazaar.functions import sql as S

    cols = ["_seq", f"{S.null_if_missing('order_id')} AS order_id", f"{S.null_if_missing('customer_id')} AS customer_id"]
    cols += [f"{S.normalize(c)} AS {c}" for c in R.NAME_COLUMNS]
    cols += [f"{S.vocabulary_lookup(c, c)} AS {c}" for c in R.CATEGORY_COLUMNS]
    cols.append(f"TRY_CAST({S.vocabulary_lookup(R.FLAG_COLUMN, R.FLAG_COLUMN)} AS BIGINT) AS {R.FLAG_COLUMN}")
    cols += [f"{S.parse_date(c)} AS {c}" for c in R.DATE_COLUMNS]
    cols += [f"{S.within(S.extract_number(c), lo, hi)} AS {c}" for c, (lo, hi) in R.NUMERIC_RANGES.items()]
    return ", ".join(cols)


def standardized_ctes_sql() -> str:
    """CTEs ``kept`` (first line per raw order id), ``std`` and ``cs`` (city to state)."""
    from bazaar.functions import sql as S

    return f"""
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {S.null_if_missing("order_id")} ORDER BY _seq) AS _rn
         FROM order_rows) WHERE _rn = 1),
std AS (SELECT {standardized_select_sql()} FROM kept),
cs AS (SELECT city, min(state) AS state FROM city_states GROUP BY city)"""


def cascade_ctes_sql() -> str:
    """CTEs through ``filled``: every fill of the cascade, one row per line."""
    from bazaar.functions import sql as S

    c_modes = {c: f"cm_{c}" for c in CUSTOMER_MODE_COLUMNS}
    parts = [standardized_ctes_sql()]
    parts.append("l0 AS (SELECT std.* REPLACE (coalesce(std.state, cs.state) AS state) FROM std LEFT JOIN cs ON std.city = cs.city)")
    for c, name in c_modes.items():
        parts.append(f"{name} AS ({S.mode_of('l0', 'customer_id', c)})")
    parts.append(f"cmed_age AS ({S.median_of('l0', 'customer_id', 'age')})")
    parts.append(f"pm_cat AS ({S.mode_of('l0', 'product_name', 'product_category')})")
    parts.append(f"pmed_price AS ({S.median_of('l0', 'product_name', 'unit_price')})")
    fills = ", ".join(f"coalesce(l0.{c}, {n}.v) AS {c}" for c, n in c_modes.items())
    joins = " ".join(f"LEFT JOIN {n} ON l0.customer_id = {n}.customer_id" for n in c_modes.values())
    parts.append(
        f"""l1a AS (SELECT l0._seq, l0.order_id, l0.customer_id, l0.signup_date, l0.order_date, l0.product_name, {fills},
        coalesce(l0.product_category, pm_cat.v) AS product_category, coalesce(l0.age, cmed_age.v) AS age,
        coalesce(l0.unit_price, pmed_price.v) AS unit_price, l0.quantity, l0.discount_pct, l0.rating
        FROM l0 {joins} LEFT JOIN cmed_age ON l0.customer_id = cmed_age.customer_id
        LEFT JOIN pm_cat ON l0.product_name = pm_cat.product_name LEFT JOIN pmed_price ON l0.product_name = pmed_price.product_name)"""
    )
    parts.append("l1 AS (SELECT l1a.* REPLACE (coalesce(l1a.state, cs.state) AS state) FROM l1a LEFT JOIN cs ON l1a.city = cs.city)")
    parts.append(f"sm_city AS ({S.mode_of('l1', 'state', 'city')})")
    parts.append(f"kmed_q AS ({S.median_of('l1', 'product_category', 'quantity')})")
    parts.append(f"kmed_r AS ({S.median_of('l1', 'product_category', 'rating')})")
    parts.append(f"hmed_d AS ({S.median_of('l1', 'channel', 'discount_pct')})")
    parts.append(
        """l2 AS (SELECT l1.* REPLACE (coalesce(l1.city, sm_city.v) AS city, coalesce(l1.quantity, kmed_q.v) AS quantity,
        coalesce(l1.rating, kmed_r.v) AS rating, coalesce(l1.discount_pct, hmed_d.v) AS discount_pct)
        FROM l1 LEFT JOIN sm_city ON l1.state = sm_city.state LEFT JOIN kmed_q ON l1.product_category = kmed_q.product_category
        LEFT JOIN kmed_r ON l1.product_category = kmed_r.product_category LEFT JOIN hmed_d ON l1.channel = hmed_d.channel)"""
    )
    table_modes = ("city", "payment_method", "channel", "customer_tier", "gender")
    table_medians = ("age", "quantity", "unit_price", "discount_pct", "rating")
    for c in table_modes:
        parts.append(f"tm_{c} AS ({S.mode_of('l2', None, c)})")
    for c in table_medians:
        parts.append(f"tmed_{c} AS ({S.median_of('l2', None, c)})")
    repl = ", ".join(
        [f"coalesce(l2.{c}, (SELECT v FROM tm_{c})) AS {c}" for c in table_modes]
        + [f"coalesce(l2.{c}, (SELECT v FROM tmed_{c})) AS {c}" for c in table_medians]
        + ["CAST(coalesce(l2.returned, 0) AS BIGINT) AS returned"]
    )
    parts.append(f"l3 AS (SELECT l2.* REPLACE ({repl}) FROM l2)")
    parts.append("filled AS (SELECT l3.* REPLACE (coalesce(l3.state, cs.state) AS state) FROM l3 LEFT JOIN cs ON l3.city = cs.city)")
    return ",\n".join(parts)


def clean_ctes_sql() -> str:
    """CTEs through ``clean``: the 24-column clean table."""
    from bazaar.functions import sql as S
    from bazaar.plans.raw_lines import age_band_sql

    required = " AND ".join(f"{c} IS NOT NULL" for c in R.REQUIRED_COLUMNS)
    return (
        cascade_ctes_sql()
        + f""",
rounded AS (SELECT filled.* REPLACE (CAST({S.round_even('age', 0)} AS BIGINT) AS age, CAST({S.round_even('quantity', 0)} AS BIGINT) AS quantity,
    {S.round_even('unit_price', 2)} AS unit_price, {S.round_even('discount_pct', 2)} AS discount_pct, {S.round_even('rating', 1)} AS rating)
    FROM filled WHERE {required}),
gross AS (SELECT *, {S.round_even('quantity * unit_price', 2)} AS gross_amount FROM rounded),
disc AS (SELECT *, {S.round_even('gross_amount * discount_pct / 100.0', 2)} AS discount_amount FROM gross),
clean AS (SELECT {", ".join(c for c in R.CLEAN_COLUMNS if c not in ("net_amount", "age_group", "order_month"))},
    {S.round_even('gross_amount - discount_amount', 2)} AS net_amount, {age_band_sql('age')} AS age_group,
    strftime(order_date, '%Y-%m') AS order_month FROM disc)"""
    )

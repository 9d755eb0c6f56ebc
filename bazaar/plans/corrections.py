"""Corrections that keep-first cleaning ignores.

Few orders have more than one line, and only those are read in full. Each later
line meets the one kept line of its order; an order id with very many lines meets
it by broadcast. What a cell means is worked out once, so differences in spelling,
units or date format are not corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions import sql as S
from bazaar.functions.dates import parse_mixed_date
from bazaar.functions.numbers import extract_number, within
from bazaar.functions.text import is_missing, normalize_whitespace, null_if_missing
from bazaar.operators.canonical import canonicalize
from bazaar.operators.joins import keyed_stats_join
from bazaar.plans import raw_lines as L
from bazaar.session import materialize
from bazaar.sources.tables import order_rows, value_aliases

COLUMNS = tuple(c for c in R.RAW_COLUMNS if c != "order_id")


def with_meaning(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """``lines`` plus a ``<column>_means`` for every raw column but the order id; null where a value means nothing."""
    labels = {f"{c}_means": c for c in R.KEY_COLUMNS}
    lines = canonicalize(lines.withColumns({m: F.col(c) for m, c in labels.items()}), aliases, labels)
    means = {"customer_id": null_if_missing("customer_id")}
    means |= {c: normalize_whitespace(c) for c in R.NAME_COLUMNS}
    means |= {c: parse_mixed_date(c) for c in R.DATE_COLUMNS}
    means |= {c: within(extract_number(c), lo, hi) for c, (lo, hi) in R.NUMERIC_RANGES.items()}
    return lines.withColumns({f"{c}_means": m for c, m in means.items()})


def corrected_cells(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """(order_id, column_name) with the kept value and the latest later value that means something else."""
    known = raw.where(~is_missing("order_id"))
    repeated = known.groupBy("order_id").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines")).where("_lines > 1")
    repeated = materialize(repeated, "repeated-orders")
    lines = keyed_stats_join(known.select("_seq", *R.RAW_COLUMNS), repeated, "order_id", "_lines").where("_first is not null")
    lines = materialize(with_meaning(lines, aliases), "lines-of-repeated-orders")

    kept = lines.where("_seq = _first").select("order_id", "_lines", F.struct(*COLUMNS, *[f"{c}_means" for c in COLUMNS]).alias("kept"))
    later = keyed_stats_join(lines.where("_seq > _first").drop("_lines"), kept, "order_id", "_lines")
    cells = [
        F.when(
            F.col(f"{c}_means").isNotNull() & ~F.col(f"{c}_means").eqNullSafe(F.col(f"kept.{c}_means")),
            F.struct(F.lit(c).alias("column_name"), null_if_missing(F.col(f"kept.{c}")).alias("kept_value"), F.col(c).alias("corrected_value")),
        )
        for c in COLUMNS
    ]
    differing = later.select("order_id", "_seq", F.explode(F.array_compact(F.array(*cells))).alias("cell"))
    latest = F.max(F.struct("_seq", "cell.kept_value", "cell.corrected_value")).alias("latest")
    found = differing.groupBy("order_id", F.col("cell.column_name").alias("column_name")).agg(latest)
    return found.select("order_id", "column_name", "latest.kept_value", "latest.corrected_value", F.col("latest._seq").alias("corrected_seq"))


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrected_cells(order_rows(spark, data_dir), value_aliases(spark, data_dir))


_MEANINGS = {
    "n": (L.NORMALIZE_WHITESPACE_SQL, R.NAME_COLUMNS),
    "c": (L.CANONICALIZE_VALUES_SQL, R.CATEGORY_COLUMNS),
    "f": (L.PARSE_RETURNED_FLAG_SQL, (R.FLAG_COLUMN,)),
    "d": (L.PARSE_MIXED_DATES_SQL, R.DATE_COLUMNS),
    "x": (L.NULL_OUT_OF_RANGE_SQL, R.NUMERIC_COLUMNS),
}
_CELLS = " UNION ALL ".join(
    [f"SELECT _seq, order_id, 'customer_id' AS column_name, customer_id AS raw, {S.null_if_missing('customer_id')} AS means FROM order_rows"]
    + [
        f"SELECT r._seq, r.order_id, '{c}', r.{c}, CAST({t}.{c} AS VARCHAR) FROM order_rows r JOIN {t} ON r._seq = {t}._seq"
        for t, (_, columns) in _MEANINGS.items()
        for c in columns
    ]
)
ORDER_CORRECTIONS_SQL = f"""
WITH {", ".join(f"{t} AS ({sql})" for t, (sql, _) in _MEANINGS.items())},
cells AS (SELECT * FROM ({_CELLS}) WHERE NOT {S.is_missing("order_id")}),
kept AS (SELECT *, min(_seq) OVER (PARTITION BY order_id) AS first_seq FROM cells),
diff AS (SELECT l.order_id, l.column_name, {S.null_if_missing("k.raw")} AS kept_value, l.raw AS corrected_value, l._seq AS corrected_seq
         FROM kept l JOIN kept k ON k._seq = l.first_seq AND k.column_name = l.column_name
         WHERE l._seq > l.first_seq AND l.means IS NOT NULL AND l.means IS DISTINCT FROM k.means)
SELECT * FROM diff QUALIFY row_number() OVER (PARTITION BY order_id, column_name ORDER BY corrected_seq DESC) = 1
"""

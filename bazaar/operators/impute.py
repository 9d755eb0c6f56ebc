"""Group-aware and table-wide imputation.

* Per-key statistics (mode, exact median) come from one aggregate per key
  and are attached with ``keyed_stats_join`` to the rows that miss a value.
* Table-wide and few-valued-key statistics come from a *stacked value
  histogram*: every (statistic, key, value) is counted in a single pass and
  the statistics are read off that small table, so one scan serves any
  number of columns.

Fills never change a non-null value; rows with a null group key get no
group fill; a group or table without values fills nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.joins import broadcast_rows_limit, has_at_most, hot_key_rows, keyed_stats_join, small_side
from bazaar.operators.stats import mode_from_counts, quantiles_from_counts
from bazaar.session import materialize


def group_statistics(
    df: DataFrame, key: str, modes: Sequence[str] = (), medians: Sequence[str] = (), prefix: str = "_by_"
) -> DataFrame:
    """One row per non-null ``key``: its row count, modes and exact medians.

    A mode is the most frequent non-null value with the smallest winning
    ties; a median is the mean of the two middle values for an even count.

    The value counts behind them are far larger than a row, so rows of ordinary
    keys are brought together as they are and counted there. Only keys with
    very many rows are counted where the rows lie, and their counts added up.
    ``df`` is read up to three times.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.mode(c, True).alias(f"{prefix}{c}") for c in modes]
    aggs += [F.median(c).alias(f"{prefix}{c}") for c in medians]
    rows = df.where(F.col(key).isNotNull()).select(key, *dict.fromkeys(c for c in (*modes, *medians) if c != key))
    hot = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_key_rows(df)).select(key)
    if has_at_most(hot, 0):
        return rows.repartition(key).groupBy(key).agg(*aggs)
    if not has_at_most(hot, broadcast_rows_limit(df)):
        return rows.groupBy(key).agg(*aggs)
    ordinary = rows.join(F.broadcast(hot), key, "left_anti").repartition(key).groupBy(key).agg(*aggs)
    return ordinary.unionByName(rows.join(F.broadcast(hot), key, "left_semi").groupBy(key).agg(*aggs))


@dataclass(frozen=True)
class GroupFill:
    """Fill ``columns`` from ``stats``, which holds them with ``prefix``, one row per ``key``."""

    key: str
    columns: Sequence[str]
    stats: DataFrame
    prefix: str


def fill_by_groups(df: DataFrame, fills: Sequence[GroupFill], *, checkpoint: bool = True) -> DataFrame:
    """Fill nulls from the statistics of several groupings; a column belongs to one of them.

    Rows that miss none of the columns are not joined with anything. ``df`` is
    read once for them and again for the others, so it should be a written table.
    """
    source = {c: f"{f.prefix}{c}" for f in fills for c in f.columns}
    lacking = F.lit(False)
    for c in source:
        lacking = lacking | F.col(c).isNull()
    part = df.where(lacking)
    for i, f in enumerate(fills):
        part = keyed_stats_join(part, f.stats, f.key, "_rows").drop("_rows")
        # The next join may read its input in several parts, which would repeat a join that moves rows.
        if checkpoint and i + 1 < len(fills) and not has_at_most(f.stats, broadcast_rows_limit(df)):
            part = materialize(part, "partly-filled")
    filled = part.select(*[F.coalesce(F.col(c), F.col(source[c])).alias(c) if c in source else F.col(c) for c in df.columns])
    return filled.unionByName(df.where(~lacking))


def fill_by_group(
    df: DataFrame,
    key: str,
    modes: Sequence[str] = (),
    medians: Sequence[str] = (),
    stats: DataFrame | None = None,
    prefix: str = "_by_",
) -> DataFrame:
    """Fill nulls in ``modes`` and ``medians`` columns from the row's group."""
    stats = group_statistics(df, key, modes, medians, prefix) if stats is None else stats
    return fill_by_groups(df, [GroupFill(key, [*modes, *medians], stats, prefix)])


@dataclass(frozen=True)
class Histogram:
    """One stacked histogram entry: counts of ``value`` per ``key``.

    ``value`` is a text or a double expression (``numeric``); ``key`` is an
    optional grouping expression.
    """

    name: str
    value: Column
    numeric: bool
    key: Column | None = None


def stacked_value_counts(df: DataFrame, histograms: Sequence[Histogram]) -> DataFrame:
    """Count (name, key, value) over all ``histograms`` in a single aggregate.

    Output columns: name, key (string), text (string), number (double), n.
    """
    entries = []
    for h in histograms:
        entries.append(
            F.struct(
                F.lit(h.name).alias("name"),
                (h.key.cast("string") if h.key is not None else F.lit(None).cast("string")).alias("key"),
                (F.lit(None).cast("string") if h.numeric else h.value.cast("string")).alias("text"),
                (h.value.cast("double") if h.numeric else F.lit(None).cast("double")).alias("number"),
            )
        )
    stacked = df.select(F.inline(F.array(*entries)))
    return stacked.groupBy("name", "key", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def histogram_mode(counts: DataFrame, name: str, by_key: bool = False) -> DataFrame:
    """Mode of histogram ``name`` (per key when ``by_key``; null keys dropped)."""
    h = counts.where(F.col("name") == name)
    if by_key:
        return mode_from_counts(h.where(F.col("key").isNotNull()), ["key"], "text", out_col="value")
    return mode_from_counts(h, [], "text", out_col="value")


def histogram_median(counts: DataFrame, name: str, by_key: bool = False) -> DataFrame:
    """Exact median of histogram ``name`` (per key when ``by_key``; null keys dropped).

    The histograms here count validated values, whose ranges bound the
    number of distinct values whatever the row count, so one running count
    per histogram stays small.
    """
    h = counts.where(F.col("name") == name)
    if by_key:
        return quantiles_from_counts(h.where(F.col("key").isNotNull()), ["key"], "number", {"value": 0.5})
    return quantiles_from_counts(h, [], "number", {"value": 0.5})


def refill_histogram(
    counts: DataFrame, name: str, by_key: DataFrame, numeric: bool, *, bounded: bool = False
) -> DataFrame:
    """Histogram ``name`` after filling its null values from ``by_key`` (key, value).

    Lets a later statistic see an earlier group fill without re-reading rows.
    ``bounded`` says the keys are vocabulary labels, whose number is bounded
    by the (size-checked) alias table, so the fills are broadcast directly.
    """
    col = "number" if numeric else "text"
    h = counts.where(F.col("name") == name)
    fills = by_key.select("key", F.col("value").cast("double" if numeric else "string").alias("_fill"))
    filled = h.join(F.broadcast(fills) if bounded else small_side(fills), "key", "left").withColumn(col, F.coalesce(F.col(col), F.col("_fill")))
    no_key = F.lit(None).cast("string").alias("key")
    return filled.groupBy("name", no_key, "text", "number").agg(F.sum("n").alias("n"))


def one_row(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Combine one-row frames with a single ``value`` column into one row.

    Empty frames (no values at all) give null, so the result always has
    exactly one row.
    """
    out = None
    for name, frame in frames.items():
        piece = frame.agg(F.max("value").alias(name))
        out = piece if out is None else out.crossJoin(piece)
    return out


def table_modes_and_medians(df: DataFrame, modes: Sequence[str] = (), medians: Sequence[str] = ()) -> DataFrame:
    """One row: ``mode_<c>`` and ``median_<c>`` over the whole table."""
    hs = [Histogram(f"mode_{c}", F.col(c), False) for c in modes]
    hs += [Histogram(f"median_{c}", F.col(c), True) for c in medians]
    counts = materialize(stacked_value_counts(df, hs), "value-histograms")  # read once per statistic
    frames = {f"mode_{c}": histogram_mode(counts, f"mode_{c}") for c in modes}
    frames |= {f"median_{c}": histogram_median(counts, f"median_{c}") for c in medians}
    row = one_row(frames)
    casts = {f"mode_{c}": df.schema[c].dataType for c in modes}
    return row.select(*[F.col(n).cast(casts[n]).alias(n) if n in casts else F.col(n) for n in row.columns])


def fill_by_table(df: DataFrame, modes: Sequence[str] = (), medians: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the table-wide mode or exact median of each column.

    Without given ``stats``, ``df`` is written first, since the statistics and the fills both read it.
    """
    if stats is None:
        df = materialize(df, "lines-to-fill")
        stats = table_modes_and_medians(df, modes, medians)
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in df.columns:
        if c in modes:
            out.append(F.coalesce(F.col(c), F.col(f"mode_{c}")).alias(c))
        elif c in medians:
            out.append(F.coalesce(F.col(c), F.col(f"median_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)

"""Exact statistics that scale: modes, quantiles and correlation.

Modes and quantiles are computed from a *value histogram*: rows are first
counted per distinct (group, value) with ordinary hash aggregation, which
combines map-side, so a hot group or a billion rows shrink to one row per
distinct value before anything moves. Ranks are then read off running
counts over that histogram. Its size is bounded by the number of distinct
values (validated columns have small domains), not by the row count, and
the interpolation rule is written out so every engine gives the same bits.
Table-wide quantiles of columns with many distinct values use
``bucketed_quantiles``, which resolves ranks inside a few value ranges only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str, n_col: str = "n") -> DataFrame:
    """Rows per distinct (groups, value); null values and groups are kept."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(n_col))


def mode_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    n_col: str = "n",
    out_col: str = "mode",
    out_rows_col: str | None = None,
) -> DataFrame:
    """Most frequent non-null value per group, smallest value on a tie.

    ``min(struct(-n, value))`` orders by count descending, then value
    ascending (code-point order for text), in one aggregate without a window.
    """
    best = F.min(F.struct((-F.col(n_col)).alias("neg_n"), F.col(value_col).alias("v")))
    picked = counts.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(best.alias("_best"))
    cols = [*group_cols, F.col("_best.v").alias(out_col)]
    if out_rows_col:
        cols.append((-F.col("_best.neg_n")).alias(out_rows_col))
    return picked.select(*cols)


def column_mode(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "mode") -> DataFrame:
    return mode_from_counts(value_counts(df, group_cols, value_col), group_cols, value_col, out_col=out_col)


def interpolate(lo: Column, hi: Column, pos: Column) -> Column:
    """Linear interpolation between the values at ranks floor(pos) and ceil(pos).

    Written as ``(ceil - pos) * lo + (pos - floor) * hi`` so that a midpoint
    is exactly the mean of the two middle values.
    """
    lower, higher = F.floor(pos), F.ceil(pos)
    return F.when(higher == lower, lo).otherwise((higher - pos) * lo + (pos - lower) * hi)


def quantiles_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    n_col: str = "n",
    total_col: str | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles per group from a value histogram.

    For the n sorted non-null values v0..v(n-1), quantile q sits at position
    q(n-1). One row per group that has at least one non-null value.
    """
    h = counts.where(F.col(value_col).isNotNull())
    ordered = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    h = h.withColumn("_cum", F.sum(n_col).over(ordered)).withColumn("_total", F.sum(n_col).over(whole))

    def at_rank(rank: Column) -> Column:
        covers = (F.col("_cum") - F.col(n_col) <= rank) & (rank < F.col("_cum"))
        return F.max(F.when(covers, F.col(value_col)))

    aggs = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_total") - 1)
        aggs += [at_rank(F.floor(pos)).alias(f"_lo_{name}"), at_rank(F.ceil(pos)).alias(f"_hi_{name}")]
    aggs.append(F.max("_total").alias("_n"))
    agg = h.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        out.append(interpolate(F.col(f"_lo_{name}").cast("double"), F.col(f"_hi_{name}").cast("double"), pos).alias(name))
    if total_col:
        out.append(F.col("_n").alias(total_col))
    return agg.select(*out)


def weighted_quantiles(
    counts: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    buckets: int = 65536,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of weighted values, per group, in two levels.

    ``counts`` holds (group, value, weight) rows, such as a value histogram;
    a value with weight w counts as w equal values. One row per group that
    has a non-null value: the group, ``n`` (total weight) and one column per
    quantile. Each group's [min, max] is cut into ``buckets`` equal ranges;
    weights are added per range (a map-side combined aggregate), the ranges
    holding the target ranks are found from those sums, and only the values
    inside them are ranked exactly. Range numbers grow with the value, so
    ranks are exact, and a range holds at most its width divided by the
    values' precision distinct values, however many rows fall into it.
    """
    b = float(buckets)
    rows = counts.where(F.col(value_col).isNotNull()).select(
        F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("value"), F.col(weight_col).alias("_w")
    )
    bounds = rows.groupBy("_g").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.when(F.col("_hi") > F.col("_lo"), F.col("_hi") - F.col("_lo")).otherwise(F.lit(1.0))
    bucket = F.least(F.floor((F.col("value") - F.col("_lo")) / width * F.lit(b)), F.lit(buckets - 1)).cast("int")
    # One bounds row per group; groups are columns or histogram names, a handful.
    cut = rows.join(F.broadcast(bounds), "_g").select("_g", bucket.alias("bucket"), "value", "_w")

    coarse = cut.groupBy("_g", "bucket").agg(F.sum("_w").alias("_rows"))
    order = Window.partitionBy("_g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    coarse = (
        coarse.withColumn("_end", F.sum("_rows").over(order))
        .withColumn("_n", F.sum("_rows").over(Window.partitionBy("_g")))
        .withColumn("_start", F.col("_end") - F.col("_rows"))
    )
    wanted = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(side).alias("side"), rank.cast("bigint").alias("rank")))
    ranks = coarse.select("_g", "_n").distinct().select("_g", "_n", F.inline(F.array(*wanted)))
    # Small join: one row per wanted rank against one row per range.
    hits = ranks.join(
        coarse.select(F.col("_g").alias("_cg"), "bucket", "_start", "_end"),
        (F.col("_g") == F.col("_cg")) & (F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_end")),
    ).select("_g", "q", "side", "bucket", (F.col("rank") - F.col("_start")).alias("_offset"), "_n")

    needed = hits.select("_g", "bucket").distinct()
    fine = cut.join(F.broadcast(needed), ["_g", "bucket"], "left_semi")
    fine = fine.groupBy("_g", "bucket", "value").agg(F.sum("_w").alias("_c"))
    inner = Window.partitionBy("_g", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_e", F.sum("_c").over(inner)).withColumn("_s", F.col("_e") - F.col("_c"))
    picked = hits.join(fine, ["_g", "bucket"]).where((F.col("_offset") >= F.col("_s")) & (F.col("_offset") < F.col("_e")))
    picked = picked.groupBy("_g").agg(
        F.max("_n").alias("n"),
        *[
            F.max(F.when((F.col("q") == name) & (F.col("side") == side), F.col("value"))).alias(f"_{side}_{name}")
            for name in quantiles
            for side in ("lo", "hi")
        ],
    )
    result = [F.col("_g").alias(group_col), F.col("n").cast("bigint").alias("n")]
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("n") - 1)
        result.append(interpolate(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), pos).alias(name))
    return picked.select(*result)


def bucketed_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float], buckets: int = 65536
) -> DataFrame:
    """Exact quantiles of several columns: one row per column (``column_name``, ``n``, quantiles).

    Columns without values get ``n`` 0 and null quantiles. See ``weighted_quantiles``.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    stacked = df.select(F.inline(F.array(*cells))).withColumn("_one", F.lit(1))
    found = weighted_quantiles(stacked, "column_name", "value", "_one", quantiles, buckets)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = F.broadcast(names).join(found, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), *quantiles)

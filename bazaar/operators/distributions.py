"""Chart-ready distributions and repeatable sampling, computed on Spark.

Histograms count rows per bin with a map-side combined aggregate and add
the empty bins from a generated bin list. The kernel density is summed over
distinct values (each weighted by its count) against a broadcast grid of
points, so its cost is distinct values x points, not rows x points; the
approximate variant first shares values out over a grid fine enough for a
stated error bound. Samples are drawn by hashing a seed with the row key,
which gives the same rows whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 25
DENSITY_POINTS = 200
SQRT_2PI = math.sqrt(2.0 * math.pi)


def value_bounds(df: DataFrame, value: str) -> DataFrame:
    """One row: lo, hi, n and sample std s of the non-null values.

    The standard deviation comes from exact sums of cents and squared cents
    (values have at most two decimals), so it does not depend on row order.
    """
    cents = F.rint(F.col(value) * F.lit(100.0)).cast("decimal(38,0)")
    sums = df.agg(
        F.min(value).cast("double").alias("lo"),
        F.max(value).cast("double").alias("hi"),
        F.count(value).alias("n"),
        F.sum(cents).alias("_s1"),
        F.sum(cents * cents).alias("_s2"),
    )
    n = F.col("n")
    var_num = (n.cast("decimal(38,0)") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    var = F.when(n >= 2, var_num / (n.cast("double") * (n - 1).cast("double")) / F.lit(10000.0))
    return sums.select("lo", "hi", "n", F.sqrt(var).alias("s"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """(bin, lower, upper, n) for ``bins`` equal bins over [min, max].

    Bins are closed on the left; the last is also closed on the right. A
    constant column is widened by 0.5 each way. Empty bins are included; no
    rows when there are no values.
    """
    b = value_bounds(df, value).where(F.col("n") > 0)
    b = b.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    idx = F.least(F.floor((F.col(value) - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins))), F.lit(bins - 1))
    counts = (
        df.where(F.col(value).isNotNull())
        .crossJoin(F.broadcast(b))
        .groupBy(idx.cast("bigint").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = df.sparkSession.range(bins).withColumnRenamed("id", "bin").crossJoin(b)
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def nice_width(lo: Column, hi: Column, max_bins: int = HISTOGRAM_BINS) -> Column:
    """Smallest width of the form 1, 2 or 5 x 10^k giving at most ``max_bins`` aligned bins."""
    k0 = F.floor(F.log10(F.greatest((hi - lo) / F.lit(float(max_bins)), F.lit(1e-300))))
    candidates = F.array(
        *[F.lit(float(m)) * F.pow(F.lit(10.0), k0 + F.lit(dk)) for dk in (-1, 0, 1, 2) for m in (1, 2, 5)]
    )
    fits = F.filter(candidates, lambda w: F.floor(hi / w) - F.floor(lo / w) + 1 <= max_bins)
    return F.when(lo == hi, F.lit(1.0)).otherwise(F.array_min(fits))


def nice_histogram(df: DataFrame, value: str, max_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """(lower, upper, n) over round-width bins [j w, (j+1) w), empty bins included."""
    b = value_bounds(df, value).where(F.col("n") > 0)
    b = b.select("lo", "hi", nice_width(F.col("lo"), F.col("hi"), max_bins).alias("w"))
    counts = (
        df.where(F.col(value).isNotNull())
        .crossJoin(F.broadcast(b.select("w")))
        .groupBy(F.floor(F.col(value) / F.col("w")).cast("bigint").alias("j"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = b.select("w", F.explode(F.sequence(F.floor(F.col("lo") / F.col("w")), F.floor(F.col("hi") / F.col("w")))).alias("j"))
    out = grid.join(counts, "j", "left")
    return out.select(
        (F.col("j") * F.col("w")).alias("lower"),
        ((F.col("j") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def _grid(df: DataFrame, bounds: DataFrame, points: int) -> DataFrame:
    g = df.sparkSession.range(points).withColumnRenamed("id", "point").crossJoin(bounds)
    return g.select("point", (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))).alias("x"), "h")


def _kde(weighted: DataFrame, value: str, bounds: DataFrame, points: int, bins: int) -> DataFrame:
    """Sum the Gaussian kernel of every (value, weight) at each grid point."""
    grid = F.broadcast(_grid(weighted, bounds, points))
    z = (F.col("x") - F.col(value)) / F.col("h")
    sums = (
        weighted.crossJoin(grid)
        .groupBy("point", "x")
        .agg(F.sum(F.col("w") * F.exp(-(z * z) / F.lit(2.0))).alias("_k"))
    )
    out = sums.crossJoin(F.broadcast(bounds))
    density = F.col("_k") / (F.col("n").cast("double") * F.col("h") * F.lit(SQRT_2PI))
    scaled = density * F.col("n").cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(F.col("point").cast("bigint").alias("point"), "x", density.alias("density"), scaled.alias("scaled_count"))


def _density_bounds(df: DataFrame, value: str) -> DataFrame:
    b = value_bounds(df, value)
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    b = b.select("lo", "hi", "n", h.alias("h"))
    return b.where((F.col("n") >= 2) & (F.col("h") > 0))


def kernel_density(df: DataFrame, value: str, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Exact Gaussian KDE (Scott bandwidth) on ``points`` points from min to max.

    Rows: point, x, density and density scaled to a ``bins``-bin histogram's
    counts. No rows when there are fewer than two values or zero spread.
    """
    bounds = _density_bounds(df, value)
    weighted = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _kde(weighted, value, bounds, points, bins)


#: Bin edges per bandwidth of the approximate density.
EDGES_PER_BANDWIDTH = 10


def approximate_kernel_density(
    df: DataFrame, value: str, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """KDE from values shared out between the two nearest edges of a grid.

    An edge gets the more of a row the nearer it lies (linear binning), which
    replaces the kernel by straight lines between edges. With edges d apart
    that moves a density by at most 0.21 (d / h)^2 of the curve's peak, 0.21
    percent here. The number of edges is ten times the range over the
    bandwidth: a few thousand for a million rows, growing with the fifth root of the rows.
    """
    bounds = _density_bounds(df, value)
    width = F.col("h") / F.lit(float(EDGES_PER_BANDWIDTH))
    place = (F.col(value) - F.col("lo")) / width
    cells = (
        df.where(F.col(value).isNotNull())
        .crossJoin(F.broadcast(bounds.select("lo", "h")))  # one row
        .groupBy("lo", "h", F.floor(place).alias("_cell"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(place - F.floor(place)).alias("_right"))
    )
    edges = F.array(
        F.struct((F.col("lo") + F.col("_cell") * width).alias(value), (F.col("_rows") - F.col("_right")).alias("w")),
        F.struct((F.col("lo") + (F.col("_cell") + 1) * width).alias(value), F.col("_right").alias("w")),
    )
    return _kde(cells.select(F.inline(edges)), value, bounds, points, bins)


def hash_sample(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) rows: those with the smallest md5(seed:key).

    The hash makes every subset of that size about equally likely and the
    choice independent of partitioning and row order. A first pass keeps
    only rows under a hash threshold (a few times ``size`` rows expected),
    so the final ordering sorts a small set instead of the whole table.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    keyed = df.withColumn("_hash", h)
    n = df.count()
    if n <= size:
        return df
    prefix = F.conv(F.substring("_hash", 1, 12), 16, 10).cast("double") / F.lit(float(16**12))
    frac = min(1.0, 4.0 * size / n + 1e-9)
    while True:
        candidates = keyed.where(prefix < F.lit(frac))
        if frac >= 1.0 or candidates.count() >= size:
            break
        frac = min(1.0, frac * 2)
    return candidates.orderBy("_hash", key).limit(size).drop("_hash")

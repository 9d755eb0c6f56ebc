"""Customer segments: groups of similar recency, frequency and spend.

K-means over whole numbers. Measures are rounded to a millionth, so all sums are
exact and neither row order nor partitioning changes a segment. The starting
centres come from a bounded sample, chosen by a hash of the customer; after that
every pass covers all customers with one aggregate, until hardly any customer
lies nearer to another segment's centre than to its own.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.customers import customer_measures
from bazaar.session import materialize
from bazaar.sources.tables import tidy_orders

SEGMENTS = 4
MEASURES = ("recency", "frequency", "spend")
UNIT = 1_000_000
#: Customers that the starting centres are found on.
SAMPLE = 5_000
#: The passes end once at most this share of the customers would change segment.
SETTLED = 0.002
MOST_PASSES = 100


def _measures(customers: DataFrame) -> DataFrame:
    """The three measures in millionths, and the spend in cents."""
    spend = F.greatest(F.col("_cents"), F.lit(0)).cast("double") / 100
    return customers.select(
        "customer_id",
        "_cents",
        (-F.col("_freshness") * UNIT).alias("recency"),
        F.rint(F.log1p(F.col("orders").cast("double")) * UNIT).cast("bigint").alias("frequency"),
        F.rint(F.log1p(spend) * UNIT).cast("bigint").alias("spend"),
    )


def starting_centres(points: np.ndarray, segments: int = SEGMENTS, tries: int = 20) -> np.ndarray:
    """The best of several k-means runs on ``points``, each started with points far apart."""
    segments = min(segments, len(np.unique(points, axis=0)))
    rng = np.random.default_rng(0)
    best, least = points[:0], math.inf
    for _ in range(tries if segments else 0):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < segments:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(50):
            distance = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            centres = np.array([points[nearest == s].mean(axis=0) if (nearest == s).any() else centres[s] for s in range(segments)])
        total = distance.min(axis=1).sum()
        if total < least:
            best, least = centres, total
    return best


def _nearest(centres: np.ndarray, scale: np.ndarray) -> Column:
    """Number of the nearest centre; ties go to the first."""
    distances = [sum((F.pow((F.col(m) - float(c)) * float(s), F.lit(2.0)) for m, c, s in zip(MEASURES, centre, scale)), F.lit(0.0)) for centre in centres]
    return F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1


def segment_customers(orders: DataFrame) -> DataFrame:
    """(customer_id, segment): 1 to 4, by the mean spend of the segment's customers, highest first.

    Each measure counts by its standard deviation over all customers. Fewer
    than four distinct points give fewer segments.
    """
    customers = materialize(_measures(customer_measures(orders)), "customer-points")
    moments = [f(F.col(m).cast("decimal(38,0)") * by).alias(f"{m}{i}") for m in MEASURES for i, (f, by) in enumerate(((F.sum, F.lit(1)), (F.sum, F.col(m))))]
    total = customers.agg(F.count(F.lit(1)).alias("n"), *moments).first()
    if not total.n:
        return customers.select("customer_id", F.lit(1).cast("bigint").alias("segment"))
    variance = [(total.n * int(total[f"{m}1"]) - int(total[f"{m}0"]) ** 2) / total.n**2 for m in MEASURES]
    scale = np.array([1 / math.sqrt(v) if v > 0 else 0.0 for v in variance])

    sample = customers.orderBy(F.xxhash64("customer_id"), "customer_id").limit(SAMPLE).select(*MEASURES).collect()
    found = starting_centres(np.array(sample, float) * scale)
    centres = np.divide(found, scale, out=np.zeros_like(found), where=scale > 0)
    for _ in range(MOST_PASSES):
        placed = customers.select("*", _nearest(centres, scale).alias("segment"))
        sums = [F.sum(m).alias(m) for m in (*MEASURES, "_cents")]
        members = {r.segment: r for r in placed.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
        means = np.array([[members[s][m] / members[s].n for m in MEASURES] if s in members else c for s, c in enumerate(centres)])
        restless = placed.where(F.col("segment") != _nearest(means, scale)).count()
        if restless <= SETTLED * total.n:
            break
        centres = means
    ranked = sorted(members, key=lambda s: (-members[s]["_cents"] / members[s].n, *means[s]))
    number = F.element_at(F.array(*[F.lit(ranked.index(s) + 1 if s in members else 0) for s in range(len(centres))]), (F.col("segment") + 1).cast("int"))
    return placed.select("customer_id", number.cast("bigint").alias("segment"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_customers(tidy_orders(spark, data_dir))

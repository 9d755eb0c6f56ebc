"""Connected components of links between rows, by alternating star contractions.

Each round links every node to the smallest node it knows, first for the
neighbours above it, then for those below. Groups of any shape shrink to stars
in about log n rounds. Every round is an aggregate with map-side combining and
a join, so neither a group nor the links ever stand in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import materialize, release


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` with columns a and b (long) to rows doc_id, component_id (the smallest id reachable).

    Only nodes that have a link to another node are returned.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # neighbours above a node move to the smallest node it knows
        upper = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        upper = materialize(upper, "upper-links")
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = (
            upper.join(lowest, "a")
            .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        before, edges = edges, materialize(lower, "links")
        release(before, upper)
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
    return nodes.union(edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct())

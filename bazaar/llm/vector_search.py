"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Vectors are dealt out to shards of bounded size. A shard's tree splits at the
median of its widest dimension and keeps the tight bounding box of every leaf.
The largest inner product that any vector in a box can reach bounds the leaf,
so leaves are visited best first and a query stops at the first leaf whose
bound is below its k-th score. Each block of queries first searches one shard;
the k-th scores found there travel along and prune the other shards at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.session import materialize

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
LEAF_VECTORS = 256


def build_leaves(vectors: np.ndarray, leaf_size: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Rows of each leaf after median splits along the widest dimension."""
    leaves, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        spread = np.ptp(vectors[rows], axis=0)
        if len(rows) <= leaf_size or not spread.any():
            leaves.append(rows)
            continue
        values = vectors[rows, int(spread.argmax())]
        order = np.argpartition(values, len(rows) // 2)
        open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best k scores and ids per query (score -inf: none), given the k-th score known so far.

    Ties go to the smaller id. A query's own id takes no part.
    """
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    leaves = build_leaves(vectors)
    low = np.array([vectors[r].min(axis=0) for r in leaves])
    high = np.array([vectors[r].max(axis=0) for r in leaves])
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        kth = np.maximum(best[active, -1], floor[active])
        leaf_of = order[active, step]
        going = bound[active, leaf_of] >= kth  # bounds only fall from here on
        active, leaf_of = active[going], leaf_of[going]
        if not len(active):
            break
        by_leaf = np.argsort(leaf_of, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf_of[by_leaf])) + 1):
            q, rows = active[group], leaves[leaf_of[group[0]]]
            scores = queries[q] @ vectors[rows].T
            scores[query_ids[q][:, None] == ids[rows][None, :]] = -np.inf
            better = scores.max(axis=1) >= np.maximum(best[q, -1], floor[q])
            if better.any():
                q = q[better]
                s = np.concatenate([best[q], scores[better]], axis=1)
                i = np.concatenate([best_ids[q], np.broadcast_to(ids[rows], (len(q), len(rows)))], axis=1)
                top = np.lexsort((i, -s), axis=1)[:, :k]
                best[q], best_ids[q] = np.take_along_axis(s, top, 1), np.take_along_axis(i, top, 1)
    return best, best_ids


def _pack(vectors: DataFrame, group: str) -> DataFrame:
    """One row per group: its ids and components as bytes."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.array(rows["v"].tolist(), np.float64)
        return pd.DataFrame({group: [rows[group].iloc[0]], "size": [rows["size"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "data": [values.tobytes()]})

    return vectors.groupBy(group, "size").applyInPandas(pack, f"{group} long, size int, ids binary, data binary")


def _search(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                ids, query_ids = np.frombuffer(r.ids, np.int64), np.frombuffer(r.query_ids, np.int64)
                vectors = np.frombuffer(r.data, np.float64).reshape(len(ids), r.size)
                queries = np.frombuffer(r.queries, np.float64).reshape(len(query_ids), r.size)
                floor = np.frombuffer(r.floor, np.float64) if r.floor else np.full(len(query_ids), -np.inf)
                best, best_ids = search_shard(ids, vectors, query_ids, queries, floor, k)
                found = np.isfinite(best)
                yield pd.DataFrame({"block": r.block, "query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": best_ids[found], "score": best[found].astype(np.int64)})

    return run


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows with the largest inner product for every query row.

    ``vectors``: vec_id (unique) and embedding; ``is_query`` is an SQL condition
    on them. Components become floor(scale * x), so scores are whole numbers,
    exact up to 2**53. Vectors that are null, empty or hold a null, NaN or
    infinite component take no part, nor do rows without a vec_id. Vectors meet
    only others of the same length.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(
        vectors.where("vec_id is not null and size(embedding) > 0").where(usable).select("vec_id", whole.alias("v"), F.size("embedding").alias("size"), F.expr(is_query).alias("asks")),
        "vectors",
    )
    n = rows.count()
    shards = -(-n // SHARD_VECTORS) or 1
    blocks = -(-rows.where("asks").count() // BLOCK_QUERIES) or 1
    shard = materialize(_pack(rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))), "shard"), "vector-shards")
    block = materialize(
        _pack(rows.where("asks").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "block").withColumnsRenamed({"ids": "query_ids", "data": "queries"}),
        "query-blocks",
    )
    schema = "block long, query_id long, vec_id long, score long"
    own = F.pmod("block", F.lit(shards))
    first = materialize(
        block.withColumn("shard", own).join(shard, ["shard", "size"]).withColumn("floor", F.lit(None).cast("binary")).mapInPandas(_search(k), schema), "first-shard"
    )

    def floors(keys: tuple, asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        kth = found.groupby("query_id")["score"].agg(lambda s: s.min() if len(s) == k else -np.inf)
        out = [kth.reindex(np.frombuffer(q, np.int64), fill_value=-np.inf).to_numpy(np.float64).tobytes() for q in asked["query_ids"]]
        return asked.assign(floor=out)[["block", "size", "query_ids", "queries", "floor"]]

    known = block.groupBy("block").cogroup(first.groupBy("block")).applyInPandas(floors, "block long, size int, query_ids binary, queries binary, floor binary")
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where(F.col("shard") != own)
    found = first.union(others.join(shard, ["shard", "size"]).mapInPandas(_search(k), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_inner_products(read_corpus_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")

"""Whitening of embeddings with a covariance that sees every distinct vector once.

Equal vectors are grouped first. The fit weighs a distinct vector by one or by
its number of copies, so the copies cost nothing after the grouping. Components
are whole numbers, as quantised embeddings are: products are taken of the
differences to the rounded mean, and the sums of all tasks are added without
rounding, so neither the order of rows nor their number blurs the covariance.
Each distinct vector is whitened once and joined back to the rows that hold it.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.session import materialize, release

#: Whole numbers up to here are exact in a double.
EXACT = 1 << 53
#: A vector with more than this share of all rows is hot: at most one over it are, and those are broadcast.
HOT_SHARE = 0.002
#: Components whose variance is below this share of the largest one are rounding noise.
NO_VARIANCE = 1e-12

_EXACT_SUM = pa.decimal128(38, 0)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of every vector length."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.filter(pa.array(sizes == size))


def _product_sums(centres: dict[int, np.ndarray]):
    """Weighted sums of products of centred components, one set of exact partial sums per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in _by_size(batch):
                y = _matrix(rows.column("x"), size) - centres[size]
                weight = rows.column("weight").to_numpy()
                most = int(np.abs(y).max()) ** 2 * int(weight.max())
                step = max(1, EXACT // max(1, most))
                kind = np.float64 if most < EXACT else object
                total = sums.setdefault(size, np.zeros((size, size), object))
                for i in range(0, len(y), step):
                    part = y[i : i + step].astype(kind)
                    product = part.T @ (part * weight[i : i + step, None].astype(kind))
                    total += product.astype(np.int64).astype(object) if kind is np.float64 else product
        for size, total in sums.items():
            i, j = np.triu_indices(size)
            values = pa.array([decimal.Decimal(int(v)) for v in total[i, j]], _EXACT_SUM)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["size", "i", "j", "v"])

    return run


def _project(models: dict[int, tuple]):
    """Deviation and whitened components of every distinct vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in _by_size(batch):
                n, sums, scaled = models[size]
                x = _matrix(rows.column("x"), size)
                top = n * max(int(x.max()), -int(x.min())) + int(np.abs(sums).max())
                kind = np.int64 if top * top * size < 1 << 63 else object
                off = n * x.astype(kind) - sums.astype(kind)
                far = (off * off).sum(axis=1)
                white = (off.astype(np.float64) / n) @ scaled
                deviation = pa.array([int(v) if v < 1 << 63 else None for v in far], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column("x"), rows.column("copies"), deviation, pa.array(list(white), pa.list_(pa.float64()))], names=["x", "copies", "deviation", "white"])

    return run


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: float = 256, count_copies: bool = False) -> DataFrame:
    """The leading whitened components of every row's vector.

    ``vectors``: vec_id and embedding. A component c becomes the whole number
    floor(scale * c). The fit sees each distinct vector once, or with
    ``count_copies`` as often as it stands in the table.

    Returns one row per input row and component (from 1, by falling variance):
    vec_id, component, n (weight of the fit), deviation (squared distance of
    n * vector from the sum of all, null beyond a long), whitened, explained
    (share of the total variance), identity_error (largest difference between
    the whitened components' covariance and the identity).

    Rows whose vector is null, empty or holds a null, NaN or infinite component
    give no rows. Repeated ids and null ids are kept as they are. Vectors of
    different lengths are fitted apart. A direction without variance is not a
    component, so equal vectors alone give no rows. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    rows = materialize(vectors.where("size(embedding) > 0").where(usable).select("vec_id", whole.alias("x")), "whole-vectors")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("size", F.size("x")).withColumn("weight", weight), "distinct-vectors")

    dimension = distinct.select("size", "weight", F.posexplode("x").alias("i", "c")).groupBy("size", "i")
    totals: dict[int, list] = {}
    for r in dimension.agg(F.sum("weight").alias("n"), F.sum(F.col("c").cast("decimal(38,0)") * F.col("weight")).alias("s")).orderBy("size", "i").collect():
        totals.setdefault(r["size"], []).append((r.n, int(r.s)))
    centres = {size: np.array([round(s / n) for n, s in t], np.int64) for size, t in totals.items()}
    products = distinct.mapInArrow(_product_sums(centres), "size int, i int, j int, v decimal(38,0)").groupBy("size", "i", "j").agg(F.sum("v").alias("v"))
    gram = {size: np.zeros((size, size), object) for size in totals}
    for size, i, j, v in products.collect():
        gram[size][i, j] = gram[size][j, i] = int(v)

    models, shares = {}, []
    for size, t in totals.items():
        n = t[0][0]
        rest = np.array([s - n * int(m) for (_, s), m in zip(t, centres[size])], object)  # what rounding the mean left over
        covariance = ((n * gram[size] - np.outer(rest, rest)) / (n * n)).astype(np.float64)
        variance, axes = np.linalg.eigh(covariance)
        variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
        real = variance > NO_VARIANCE * max(variance[0], 0)
        models[size] = n, np.array([s for _, s in t], object), axes[:, real] / np.sqrt(variance[real])
        shares += [(size, k + 1, n, float(e / np.trace(covariance))) for k, e in enumerate(variance[real])]

    white = materialize(distinct.mapInArrow(_project(models), "x array<long>, copies long, deviation long, white array<double>").withColumn("size", F.size("x")), "whitened-vectors")
    value = [F.get("white", F.lit(i)) for i in range(components)]
    mean = [F.sum(v * weight) / F.sum(weight) for v in value]
    off = [
        F.abs(F.sum(value[i] * value[j] * weight) / F.sum(weight) - mean[i] * mean[j] - int(i == j))
        for i in range(components)
        for j in range(i, components)
    ]
    errors = {r["size"]: r.error for r in white.groupBy("size").agg(F.array_max(F.array(*off)).alias("error")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(*s, errors[s[0]]) for s in shares], "size int, component int, n long, explained double, identity_error double"
    )

    # rows of a hot vector meet it without moving; all others are joined by their vector
    hot = F.col("copies") > HOT_SHARE * rows.count()
    few = F.broadcast(white.where(hot))
    joined = rows.join(few, "x").unionByName(rows.join(F.broadcast(white.where(hot).select("x")), "x", "left_anti").join(white.where(~hot), "x"))
    release(distinct)
    return (
        joined.select("vec_id", "size", "deviation", F.posexplode("white").alias("at", "whitened"))
        .withColumn("component", F.col("at") + 1)
        .join(F.broadcast(facts), ["size", "component"])
        .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the four directions that explain most of the distinct vectors' variance."""
    return whiten_vectors(read_corpus_table(spark, data_dir, "embeddings"))

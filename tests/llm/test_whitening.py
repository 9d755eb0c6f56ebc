"""Whitened vectors against a direct computation with numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bazaar.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, x int, size string"


def expected(vectors: dict, components: int, count_copies: bool) -> dict:
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    fit = np.array(list(x.values()) if count_copies else sorted(set(map(tuple, x.values()))))
    n, s = len(fit), fit.sum(axis=0)
    e, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, axes = e[::-1][:components], axes[:, ::-1][:, :components]
    return {i: (n, int(((n * v - s) ** 2).sum()), abs((v - s / n) @ axes / np.sqrt(e)), e / np.trace(np.cov(fit.T, bias=True))) for i, v in x.items()}


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_vectors_equal_numpy(spark, count_copies):
    rng = random.Random(8)
    vectors = {i: [rng.gauss(5, d + 1) for d in range(6)] for i in range(200)}
    vectors |= {i: vectors[7] for i in range(200, 300)}  # one vector holds a third of all rows
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, 3, "a clashing name") for i, v in [*vectors.items(), *odd]], SCHEMA)
    got = whiten_vectors(table, 3, count_copies=count_copies).collect()
    want = expected(vectors, 3, count_copies)
    assert len(got) == 3 * len(vectors) and {r.vec_id for r in got} == set(vectors)
    for r in got:
        n, deviation, whitened, explained = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(whitened[r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(explained[r.component - 1]) and r.identity_error < 1e-9


def test_vectors_without_variance_or_of_other_lengths(spark):
    rows = [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [1.0]), (2, [2.0]), (3, [3.0])]
    table = spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA)
    got = whiten_vectors(table).orderBy("whitened").collect()
    assert {(r.vec_id, round(abs(r.whitened), 6), r.n) for r in got} == {(None, 1.224745, 3), (2, 0.0, 3), (3, 1.224745, 3)}
    assert whiten_vectors(table.where("false")).count() == 0 == whiten_vectors(table.where("vec_id = 1")).count()

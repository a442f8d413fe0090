"""Exact moments and whitened coordinates against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewcraft.llm.whitening import cross_products, fit_whitening, scaled_vectors, whiten

COLUMNS = "vec_id long, embedding array<double>, x string, component int"


@given(st.lists(st.lists(st.integers(0, 2**46), min_size=3, max_size=3), min_size=1, max_size=150))
def test_bit_planes_give_exact_products(rows):
    exact = np.array(rows, dtype=object)
    assert (cross_products(np.array(rows)) == exact.T @ exact).all()


def vectors(spark, rows):
    return scaled_vectors(spark.createDataFrame([(i, v, "x", 1) for i, v in rows], COLUMNS))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] - 2
    points[:40] = points[0]  # one vector many times, counted once
    unusable = [(-1, None), (-2, []), (-3, [1.0] * 5 + [None]), (-4, [float("nan")] * 6), (-5, [float("-inf")] * 6), (-6, [1.0])]
    scaled = vectors(spark, [*enumerate(points.tolist()), *unusable, (None, points[7].tolist())])
    model = fit_whitening(scaled, 3)
    distinct = np.unique(np.floor(256 * points), axis=0)
    assert model.n == 261 and model.sums == distinct.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.explained, np.linalg.eigvalsh(np.cov(distinct.T))[::-1][:3] / np.trace(np.cov(distinct.T)))

    found = whiten(scaled, model).orderBy("vec_id", "component").collect()
    assert len(found) == 3 * 301 and [r.vec_id for r in found[:3]] == [None] * 3
    z = np.array([r.whitened for r in found[3:]]).reshape(300, 3)
    _, first = np.unique(np.floor(256 * points), axis=0, return_index=True)
    assert np.allclose(np.cov(z[first].T, bias=True), np.eye(3))
    far = ((261 * np.floor(256 * points) - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in found[3::3]] == far.astype(int).tolist()


def test_large_entries_stay_exact(spark):
    points = [[2.0**40, 1.0], [-(2.0**40), 0.5], [0.0, 3.0]]
    scaled = vectors(spark, enumerate(points))
    model = fit_whitening(scaled)
    x = [[int(256 * c) for c in p] for p in points]
    far = [sum((3 * c - s) ** 2 for c, s in zip(p, model.sums)) for p in x]
    assert [int(r.deviation) for r in whiten(scaled, model).where("component = 1").orderBy("vec_id").collect()] == far


def test_vectors_without_variance(spark):
    assert fit_whitening(vectors(spark, [(1, None)])) is None
    scaled = vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    model = fit_whitening(scaled)
    assert model.n == 1 and model.explained == [None, None] and model.identity_error is None
    assert whiten(scaled, model).where(F.col("whitened").isNull() & (F.col("deviation") == 0)).count() == 4

"""Hard negatives and whitened vectors against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.hard_negatives import mine_negatives
from millrace.llm.singular import bidiagonal, leading_directions, squared_values
from millrace.llm.whitening import whiten

SHAPE = "vec_id bigint, embedding array<double>, label int, block int, x string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around three centres, with repeats."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 6))
    found = (centres[np.arange(400) % 3] + rng.normal(size=(400, 6)) / 3).round(3)
    found[40:60] = found[40]
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 4, 0, "") for i, v in enumerate(vectors)]
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("-inf")] * 6]
    rows += [(500 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(600, [1.0] * 6, None, 0, "")]
    return spark.createDataFrame(rows, SHAPE).repartition(5)


def test_negatives_equal_brute_force(table, vectors):
    whole, expected = np.floor(vectors * 256).astype(int), []
    for anchor in range(0, 400, 20):
        scores = whole @ whole[anchor]
        ranked = sorted((-int(s), i) for i, s in enumerate(scores) if i != anchor)
        for positive, i in [(-s, i) for s, i in ranked if i % 4 == anchor % 4][:5]:
            near = [(j, -s) for s, j in ranked if j % 4 != anchor % 4 and 80 * positive <= -100 * s <= 100 * positive]
            expected += [(anchor, i, rank, j, positive, s) for rank, (j, s) in enumerate(near[:5], 1)]
    found = mine_negatives(table, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert mine_negatives(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_repeated_ids_and_short_vectors(spark):
    rows = [(0, [1.0, 1.0], 0), (0, [1.0, 1.0], 0), (1, [1.0], 0), (2, [0.9, 0.0], 1)]
    found = mine_negatives(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), F.col("id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 256 * 256, 230 * 256)]


def test_whitening_equals_eigenvectors_of_the_covariance(table, vectors):
    whole = np.floor(vectors * 256).astype(int)
    whole = np.vstack([whole, np.full((1, 6), 256)])
    ids = [*range(400), 600]
    fit = np.unique(whole, axis=0)
    count, centred = len(fit), fit - fit.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / count)
    expected = (whole - fit.mean(0)) @ axes / np.sqrt(variances)
    deviation = ((count * whole - fit.sum(0)) ** 2).sum(1)
    found = whiten(table).collect()
    assert len(found) == 4 * len(ids)
    for component in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == component}
        column = expected[:, -component]
        got = np.array([own[i].whitened for i in ids])
        assert min(abs(got - column).max(), abs(got + column).max()) < 1e-9
        assert [own[i].deviation for i in ids] == deviation.tolist()
        assert all(r.n == count and r.identity_error < 1e-9 for r in own.values())
        assert abs(own[0].explained - variances[-component] / variances.sum()) < 1e-12
    assert whiten(table.limit(0)).count() == whiten(table.where("vec_id = 1")).count() == 0


@pytest.mark.parametrize("scales", [[1.0], [3, 3, 3, 2, 2, 1], np.logspace(0, -12, 20), [5, 1, 0, 0], [0, 0, 0]])
def test_singular_values_keep_their_accuracy(scales):
    size = len(scales)
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))
    matrix = np.diag(np.asarray(scales, float)) @ turn
    diagonal, above, _ = bidiagonal(matrix)
    exact = np.sort(np.asarray(scales, float))[::-1]
    assert np.allclose(np.sqrt(squared_values(diagonal, above)), exact, rtol=1e-12, atol=1e-13 * exact[0] + 1e-140)
    squares, vectors, _ = leading_directions(matrix, 4)
    assert len(squares) == min(4, np.count_nonzero(exact))
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-13)
    assert np.allclose(np.linalg.norm(matrix @ vectors, axis=0), np.sqrt(squares), rtol=1e-12)

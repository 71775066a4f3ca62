"""Embedding whitening against plain whole-number arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from annuaire.llm import whitening


def test_common_bits_give_exact_products():
    x = np.random.default_rng(3).integers(0, 300, (130, 5))
    totals = np.zeros((17, 5, 5), np.int64)
    for part in (x[:70], x[70:]):
        whitening.add_common_bits(whitening.bit_planes(part, 9), totals)
    assert (np.tensordot(1 << np.arange(17), totals, 1) == x.T @ x).all()


def plain(vectors: list) -> tuple[int, dict]:
    """Number of distinct vectors, and each vector's deviation, by whole numbers only."""
    grid = [tuple(math.floor(64 * c) + 1_000_000 for c in v) for v in vectors]
    fit = list(set(grid))
    sums = [sum(col) for col in zip(*fit)]
    return len(fit), [sum((len(fit) * a - s) ** 2 for a, s in zip(x, sums)) for x in grid], grid, fit, sums


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitened_rows_equal_plain_arithmetic(spark, scale):
    r = np.random.default_rng(4)
    good = (r.normal(size=(200, 20)) @ r.normal(size=(20, 20)) * scale).tolist()
    good += good[:30]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0], []]
    rows = [(i, v, 7) for i, v in enumerate(good + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(6)).collect()
    n, deviations, grid, fit, sums = plain(good)
    assert len(found) == len(good) * 16 and {r.n for r in found} == {n}
    assert {r.vec_id: r.deviation for r in found} == dict(enumerate(deviations))
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x, sums)] for x in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    table = np.zeros((len(good), 16))
    for row in found:
        table[row.vec_id, row.component - 1] = row.whitened
        assert math.isclose(row.explained, values[-row.component] / values.sum(), rel_tol=1e-6) and row.identity_error < 1e-6
    every = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x, sums)] for x in grid])
    expected = every @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-5)


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0

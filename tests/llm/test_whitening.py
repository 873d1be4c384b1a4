"""Whitening against a dense eigenvalue solver, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.whitening import (
    eigenvalues_above,
    fit_whitening,
    largest_components,
    usable_vectors,
    whiten,
)

SCHEMA = "vec_id long, embedding array<float>, steps string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in vectors]
    return usable_vectors(spark.createDataFrame(rows, SCHEMA), "embedding")


@pytest.mark.parametrize("size,seed", [(1, 0), (3, 1), (17, 2), (64, 3)])
def test_components_equal_dense_solver(size, seed):
    random = np.random.default_rng(seed)
    data = random.normal(size=(200, size)) * random.uniform(0.5, 3, size)
    matrix = np.cov(data.T, bias=True).reshape(size, size)
    values, vectors = largest_components(matrix, 4)
    true = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, true[:4], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    for bound in np.linspace(0, true[0] * 1.1, 9):
        assert eigenvalues_above(matrix, bound) == (true > bound).sum()


def test_equal_eigenvalues_are_all_found():
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(9, 9)))
    matrix = turn @ np.diag([5, 4, 3, 3, 3, 3, 1, 1, 0.0]) @ turn.T
    values, vectors = largest_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(values, [5, 4, 3, 3])
    assert np.allclose(vectors.T @ vectors, np.eye(4))


def test_whitened_rows(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(300, 8)) * np.arange(1, 9)
    rows = [*enumerate(vectors), *[(1000 + i, vectors[0]) for i in range(50)], (7, vectors[9])]
    odd = [(None, vectors[3]), (2000, None), (2001, [None] + [1.0] * 7), (2002, [np.nan] * 8),
           (2003, [np.inf] * 8), (2004, [])]
    usable = table(spark, rows + odd)
    fitted = fit_whitening(usable)
    steps = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    assert fitted.rows == 300 and fitted.sums.tolist() == steps.sum(axis=0).tolist()
    assert fitted.identity_error < 1e-10
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    axes = axes[:, ::-1][:, :4] * np.sign((axes[:, ::-1][:, :4] * fitted.vectors).sum(axis=0))
    expected = (steps - steps.mean(axis=0)) @ axes / np.sqrt(values[::-1][:4])
    found = whiten(usable, fitted).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        if r["vec_id"] is not None and r["vec_id"] < 300 and r["vec_id"] != 7:
            assert np.allclose(r["whitened"], expected[r["vec_id"]], atol=1e-9)
            deviation = ((300 * steps[r["vec_id"]] - steps.sum(axis=0)) ** 2).sum()
            assert r["deviation"] == deviation


def test_few_or_no_directions(spark):
    assert fit_whitening(table(spark, [(1, None)])) is None
    same = table(spark, [(i, [1.0, 2.0]) for i in range(5)])
    fitted = fit_whitening(same)
    assert len(fitted.values) == 0 and [r["whitened"] for r in whiten(same, fitted).collect()] == [[]] * 5
    line = fit_whitening(table(spark, [(i, [i, 2.0 * i, 0]) for i in range(9)]))
    assert len(line.values) == 1
    with pytest.raises(ValueError):
        fit_whitening(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


def test_large_deviations_are_exact(spark):
    rows = table(spark, [(i, [2.0**20 * i, 3.0]) for i in range(1, 40)] + [(99, [2.0**40, 0])])
    found = {r["vec_id"]: r["deviation"] for r in whiten(rows, fit_whitening(rows)).collect()}
    assert found[99] is None

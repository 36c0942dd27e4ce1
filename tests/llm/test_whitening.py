"""Whitening and spectrum slicing against numpy's eigenvectors.  All vectors are made up for the test."""

import numpy as np
import pytest

from dockwise.llm.spectrum import count_above, leading_eigenpairs
from dockwise.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [[5.0], [4, 4, 4, 1], [9, 8.999999, 3, 0, 0, -2], list(range(40))])
def test_leading_eigenpairs(values):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    found, axes = leading_eigenpairs((matrix + matrix.T) / 2, 8)
    want = sorted(values, reverse=True)[:8]
    assert np.allclose(found, want, atol=1e-12 * max(want))
    assert np.allclose(matrix @ axes, axes * found, atol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-12)
    assert count_above(matrix, 2.5) == sum(v > 2.5 for v in values)


def test_count_needs_pivots_of_two_rows():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_components_match_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((300, 10)) * np.arange(1, 11) / 10).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(data)]
    rows += [(900, None, None), (901, [None] * 10, ""), (902, [float("nan")] * 10, ""), (903, [float("inf")] + [0.0] * 9, ""),
             (904, [1.0], ""), (905, [], ""), (None, rows[5][1], ""), (6, rows[6][1], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    fit = [r for r in rows if r[1] and len(r[1]) == 10 and np.isfinite(np.array(r[1], float)).all()]
    x = np.floor(1024 * np.array([r[1] for r in fit])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    places = np.abs((x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    want = {(r[0], k + 1, int(((n * row - total) ** 2).sum())): places[i, k] for i, (r, row) in enumerate(zip(fit, x)) for k in range(8)}
    assert len(got) == 8 * n
    assert {(r.vec_id, r.component, int(r.deviation)) for r in got} == set(want)
    assert max(abs(abs(r.whitened) - want[r.vec_id, r.component, int(r.deviation)]) for r in got) < 1e-9
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-12
    assert all(abs(r.explained - values[-r.component] / values.sum()) < 1e-12 for r in got)


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.25], ""), (2, [0.5, 0.25], "")], SCHEMA)).count() == 0
    flat = whiten(spark.createDataFrame([(i, [0.5, i / 8], "") for i in range(4)], SCHEMA)).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 4

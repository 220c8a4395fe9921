"""Whitened embeddings against a direct computation, and eigenvectors of clustered eigenvalues."""

import numpy as np
import pytest

from larder.llm.embedding_whitening import refined_eigenvectors, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


def test_matches_direct_computation(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    good[100:150] = good[0]
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows = [(i, v, "x", None) for i, v in enumerate(good.tolist() + odd)]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    grid = np.floor(good.astype(float) * 1024).astype(int) + 100_000
    whole = len(grid) * grid - grid.sum(axis=0)
    variances, vectors = np.linalg.eigh((whole / 400).T @ (whole / 400) / 400)
    expected = (whole / 400) @ vectors[:, :-9:-1] / np.sqrt(variances[:-9:-1])
    found = np.array([got[i].whitened for i in range(400)])
    signs = np.sign((found * expected).sum(axis=0))
    assert set(got) == set(range(400)) and np.abs(found * signs - expected).max() < 1e-10
    assert [got[i].deviation for i in range(400)] == (whole**2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, variances[:-9:-1] / variances.sum(), rtol=1e-10)
    assert {r.n for r in got.values()} == {400} and got[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [np.arange(30.0, 0, -1), np.array([1 + 1e-7, 1, 1 - 1e-7, 0.5 + 1e-10, 0.5]),
                                    np.array([3.0, 3.0, 3.0, 1.0]), np.array([1, 1e-3, 1e-9, 0.0])])
def test_eigenvectors_to_double_precision(values):
    wide = np.longdouble
    basis = np.linalg.qr(np.random.default_rng(6).normal(size=(len(values),) * 2))[0].astype(wide)
    for _ in range(3):  # right angles beyond double precision
        basis = basis @ (wide(1.5) * np.eye(len(values), dtype=wide) - basis.T @ basis / 2)
    matrix = (basis * values.astype(wide)) @ basis.T
    found, vectors = refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-15 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    if len(set(values)) == len(values):
        turned = np.abs(np.abs(vectors.T @ basis) - np.eye(len(values))).max()
        assert turned < 1e-17 / np.abs(np.diff(values)).min() + 1e-15


def test_few_or_equal_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whiten(frame([])).count() == whitened_components(frame([(1, None, "", ""), (2, [], "", "")])).count() == 0
    same = whitened_components(frame([(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", "")])).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened) for r in same] == [(1, 1, 0, 0.0), (1, 2, 0, 0.0)] * 2
    huge = whiten(frame([(1, [1e30, 0.0], "", ""), (2, [-1e30, 1.0], "", "")])).collect()
    assert [r.deviation for r in huge] == [None, None] and [abs(round(r.whitened[0], 9)) for r in huge] == [1, 1]

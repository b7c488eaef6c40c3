"""Whitening against a plain eigendecomposition, and the eigenvalue search on hard spectra."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import whitening as W


def _with_values(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return (q * np.asarray(values, float)) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 64, 64), np.ones(20), [5.0] * 3 + [2.0] * 18 + [1.0] * 11, np.logspace(0, -11, 24), [7.0], [3.0, 3.0 - 1e-9, 1.0],
    [9.0, 4.0] + [0.0] * 10, 1 + 1e-3 * np.random.default_rng(3).random(64), [1e-12, 2e-12, 5e-12]])
def test_components_are_the_greatest_eigenvalues(values):
    a = _with_values(values)
    found, vectors = W.leading_components(a, 16)
    expected = np.sort(values)[::-1]
    expected = expected[expected > 1e-10 * expected[0]][:16]
    assert len(found) >= len(expected) and np.allclose(found[:len(expected)], expected, rtol=0, atol=1e-12 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-11 * expected[0]


def test_rows_match_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))).astype("float32").tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(7, vectors[7], "x"), (1000, vectors[3], "y"), (1001, None, "x"), (1002, [], "x"),
            (1003, [None] * 20, "x"), (1004, [float("nan")] * 20, "x"), (1005, [float("inf")] + [0.0] * 19, "x"), (1006, [1.0, 2.0], "x")]
    got = W.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")).toPandas()
    assert len(got) == 302 * 16 and set(got.vec_id) == {*range(300), 1000}
    x = np.floor(np.array(vectors, float) * 64).astype("int64") + 1_000_000
    n, mean, total = len(x), x.mean(axis=0), x.sum(axis=0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    whitened = (x - mean) @ axes / np.sqrt(values)
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:300]
    signs = np.sign((table * whitened).sum(axis=0))
    assert np.allclose(table * signs, whitened, atol=1e-8)
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9 and set(got.n) == {n}
    one = got[got.component == 1].drop_duplicates("vec_id").set_index("vec_id")
    assert all(int(one.deviation[i]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total)) for i in (0, 7, 299))
    assert one.explained[0] == pytest.approx(values[0] / np.trace(np.cov(x.T, bias=True)), rel=1e-9)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        got = W.whiten(spark.createDataFrame(rows, schema))
        assert got.columns == columns and got.collect() == []

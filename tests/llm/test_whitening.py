"""Whitened embeddings: equal to a plain computation, also with close eigenvalues and odd rows."""

from decimal import Decimal

import numpy as np
import pytest

from trialguard.llm.whitening import eigenvectors, whiten, whitened_components


@pytest.mark.parametrize("values", [np.arange(1, 41) ** 2.0, [5, 5 + 1e-9, 5 - 1e-9, 3, 3, *[1] * 20], [7, 7 + 1e-7, *[0] * 10], [0] * 4])
def test_refined_eigenvectors_are_right_to_double_precision(values):
    values = np.array(values, float)
    turned = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0]
    matrix = (turned * values) @ turned.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    size = max(values.max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_components_equal_a_plain_computation(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(300, 6)) * [3, 1, 1, 0.5, 0.2, 2] + 40
    rows = np.concatenate([rows, np.repeat(rows[:1], 150, axis=0)])  # copies count once
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = whitened_components(table).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(rows * 256).astype(int)
    once = np.unique(whole, axis=0)
    n, sums, covariance = len(once), once.sum(axis=0), np.cov(once.T, bias=True)
    values, vectors = (x[..., ::-1][..., :4] for x in np.linalg.eigh(covariance))
    expected = (whole - sums / n) @ vectors / np.sqrt(values)
    given = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(given * np.sign(given[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert (found.deviation.to_numpy().reshape(-1, 4) == ((n * whole - sums) ** 2).sum(axis=1)[:, None]).all()
    assert (found.n == n).all() and np.allclose(found.explained[:4], values / np.trace(covariance)) and found.identity_error.max() < 1e-9


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    assert whiten(table([])).collect() == [] and whiten(table([(1, None, "x")])).collect() == []
    single = whiten(table([(1, [1.0, 2.0], "x")] * 2)).collect()
    assert [(r.component, r.n, r.whitened, r.explained) for r in single] == [(1, 1, None, None), (2, 1, None, None)] * 2
    mixed = whiten(table([(None, [1e14], "x"), (2, [0.0, 1.0], "x")])).collect()
    assert len(mixed) == 4 and {r.deviation for r in mixed} == {Decimal(25600000000000000**2 + 256**2)}
    assert {r.deviation for r in whitened_components(table([(None, [1e14], "x"), (2, [0.0, 1.0], "x")])).collect()} == {None}

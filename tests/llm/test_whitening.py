"""Eigenvalue updates and whitened vectors, against NumPy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from feedline.llm import whitening


def test_updates_keep_the_spectrum_exact():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 24):
        matrix, values, vectors = np.zeros((size, size)), np.zeros(size), np.eye(size)
        for turn in range(60):
            step = rng.standard_normal(size) * 10.0 ** rng.integers(-3, 3)
            if turn % 5 == 0:
                step = np.eye(size)[turn % size] * 3.0  # equal eigenvalues, and directions left alone
            matrix += np.outer(step, step)
            values, vectors = whitening.add_direction(values, vectors, step)
            top = np.abs(matrix).max()
            assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-11)
            assert np.allclose((vectors * values) @ vectors.T, matrix, atol=1e-11 * top * size)


def test_rows_in_any_blocks_give_one_spectrum():
    rows = np.random.default_rng(2).standard_normal((500, 6)) * [9, 5, 3, 2, 1, 0] + 1e6
    want = np.linalg.eigvalsh(np.cov(rows.T, bias=True) * len(rows))
    for cuts in ([], [1, 3, 4], [250], range(0, 500, 7)):
        got = whitening.spectrum_of(np.split(rows, cuts), 6)
        assert got.rows == 500 and np.allclose(got.mean, rows.mean(axis=0)) and np.allclose(got.values, want, atol=1e-6)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((3000, 8)) @ rng.standard_normal((8, 8)) + 1e6
    rows = [(i, v.tolist(), "old") for i, v in enumerate(data)] + [(1, data[0].tolist(), "repeated")]
    odd = [(9000, None, ""), (9001, [1.0, None] * 4, ""), (9002, [float("nan")] * 8, ""), (9003, [1.0], ""), (9004, [], "")]
    table = spark.createDataFrame(rows + odd, "`vec id` long, vector array<double>, whitened string").repartition(70)
    usable = whitening.of_common_length(table)
    assert usable.count() == len(rows)
    model = whitening.fit_whitening(usable, 5)
    data = np.vstack([data, data[:1]])
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-9)
    assert np.allclose(np.abs((model.axes * vectors[:, ::-1][:, :5]).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    got = {r["vec id"]: r.whitened for r in whitening.whiten(usable, model).collect()}
    want = (data - data.mean(axis=0)) @ model.axes / np.sqrt(model.variances)
    assert all(np.allclose(got[i], want[i], atol=1e-7) for i in range(2, 3000))
    assert whitening.identity_error(usable, model) < 1e-9


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, rows):
    table = whitening.of_common_length(spark.createDataFrame([(r,) for r in rows], "vector array<double>"))
    model = whitening.fit_whitening(table)
    assert model.variances.size == 0 and whitening.identity_error(table, model) == 0
    assert [r.whitened for r in whitening.whiten(table, model).collect()] == [[]] * len(rows)

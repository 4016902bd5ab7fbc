"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from roadflow.llm.whitening import Spectrum, combined, updated, whiten_vectors, with_block

SCHEMA = "vec_id long, embedding array<float>, x int, whitened int, n string"


def scatter(x):
    away = x - x.mean(0)
    return away.T @ away


def test_an_update_keeps_the_decomposition():
    rng = np.random.default_rng(1)
    for values in ([0, 0, 0, 0, 0], [1, 1, 1, 2, 2], [0, 1e-9, 1, 1 + 1e-14, 5]):
        values, vectors = np.array(values, float), np.linalg.qr(rng.normal(size=(5, 5)))[0]
        for x in (rng.normal(size=5), vectors[:, 2] * 3, np.zeros(5), vectors[:, 0] + 1e-9 * vectors[:, 3]):
            told = vectors @ np.diag(values) @ vectors.T + np.outer(x, x)
            found, turned = updated(values, vectors, x)
            assert np.allclose(turned @ np.diag(found) @ turned.T, told, atol=1e-12)
            assert np.allclose(turned.T @ turned, np.eye(5), atol=1e-12) and (np.diff(found) >= 0).all()


def test_spectra_of_parts_make_the_spectrum_of_all():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 7)) * np.arange(1, 8) + 50
    parts = [with_block(with_block(None, x[a : a + 60]), x[a + 60 : a + 100]) for a in range(0, 400, 100)]
    whole = parts[0]
    for part in parts[1:]:
        whole = combined(whole, Spectrum.unpacked(part.packed()))
    assert whole.n == 400 and np.allclose(whole.mean, x.mean(0))
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, scatter(x))


def test_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0]  # the last entry never varies: five components
    rows = [(i, v.tolist(), 1, 2, "n") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), 1, 2, "n") for i in range(150)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [3e38] * 6]
    rows += [(5000 + i, v, 1, 2, "n") for i, v in enumerate(odd)]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), steps=64, offset=1_000_000).toPandas()
    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(scatter(fit) / len(fit))
    told = (x - fit.mean(0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert len(found) == 450 * 5 and set(found.n) == {len(fit)} and found.identity_error.max() < 1e-9
    got = found[found.vec_id < 300].sort_values(["vec_id", "component"])
    whitened = got.whitened.to_numpy().reshape(300, 5)
    assert np.allclose(abs(whitened), abs(told), atol=1e-8)
    assert np.allclose(got.explained[:5], values[:0:-1] / values.sum())
    assert got.deviation[::5].tolist() == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_no_variance_no_components(spark, vectors):
    rows = spark.createDataFrame([(i, v, 1, 2, "n") for i, v in enumerate(vectors)], SCHEMA)
    assert whiten_vectors(rows).count() == 0

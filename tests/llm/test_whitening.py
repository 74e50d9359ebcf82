"""Components and whitened vectors against numpy's own decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from scrubline.llm.whitening import Spectrum, principal_components, scatter_along, usable, whiten


def _vectors(case: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    if case == "far from zero":
        return np.floor(rng.normal(size=(700, 12)) * rng.uniform(1, 300, 12)) + 100_000
    if case == "flat":
        return rng.normal(size=(300, 3)) @ rng.normal(size=(3, 9))
    if case == "equal variances":
        return np.repeat(np.eye(6), 20, axis=0)
    if case == "one vector":
        return np.ones((30, 4))
    return rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10))


CASES = ["mixed", "far from zero", "flat", "equal variances", "one vector"]


@pytest.mark.parametrize("case", CASES)
def test_updates_keep_the_spectrum(case):
    vectors = _vectors(case)
    first, second = Spectrum(vectors.shape[1]), Spectrum(vectors.shape[1])
    for start in range(0, len(vectors), 37):
        (first if start % 2 else second).add_block(vectors[start : start + 37])
    first.merge(second)
    centred = vectors - vectors.mean(axis=0)
    scatter = centred.T @ centred
    size = max(scatter.max(), 1)
    assert first.n == len(vectors)
    assert np.allclose(first.eigenvectors.T @ first.eigenvectors, np.eye(vectors.shape[1]), atol=1e-12)
    assert np.allclose((first.eigenvectors * first.eigenvalues) @ first.eigenvectors.T / size, scatter / size, atol=1e-12)


@pytest.mark.parametrize("case", CASES)
def test_whitened_vectors_have_unit_covariance(spark, case):
    vectors = _vectors(case)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>").repartition(40)
    found = principal_components(table, "v")
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert np.allclose(found.variances, expected, atol=1e-12 * max(1, expected[0]))
    size = found.distinct(5)
    assert size == min(5, np.linalg.matrix_rank(vectors - vectors.mean(axis=0), tol=1e-6))
    white = whiten(table, "v", found, 5)
    assert {len(r["whitened"]) for r in white.collect()} == {size}
    if size:
        assert np.allclose(scatter_along(white, "whitened", np.zeros(size), np.eye(size)) / len(vectors), np.eye(size), atol=1e-9)


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [0.0, 0.5]]
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(v, "kept") for v in good + bad], "v array<float>, whitened string")
    rows = usable(table, "v")
    assert sorted(r["v"] for r in rows.collect()) == sorted(good)
    assert whiten(rows, "v", principal_components(rows, "v"), 8).columns == ["v", "whitened"]
    nothing = usable(table.limit(0), "v")
    found = principal_components(nothing, "v")
    assert (found.n, whiten(nothing, "v", found, 8).collect()) == (0, [])

"""Components and whitened vectors against the eigenvectors of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from voltaic.llm import whitening


def table(spark, rows: np.ndarray, kind: str = "long"):
    return spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], f"vec_id long, vector array<{kind}>, unused string").drop("unused").repartition(3)


def check(spark, rows: np.ndarray, kind: str = "long", most: int = 8):
    vectors = table(spark, rows, kind)
    found = whitening.components(vectors, most)
    centred = rows - rows.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(rows))
    values, basis = values[::-1], basis[:, ::-1]
    width = min(most, int((values > 1e-9 * values[0]).sum()))
    assert np.allclose(found.deviations**2, values[:width], rtol=1e-9)
    assert np.allclose(found.explained, values[:width] / values.sum(), rtol=1e-9)
    assert np.allclose(found.basis.T @ found.basis, np.eye(width), atol=1e-11)
    assert np.allclose(centred.T @ (centred @ found.basis) / len(rows), found.basis * values[:width], atol=1e-8 * values[0])
    assert whitening.identity_error(vectors, found) < 1e-6
    made = {(r["vec_id"], r["component"]): r["whitened"] for r in whitening.whiten(vectors, found).collect()}
    expected = centred @ found.basis / found.deviations
    assert len(made) == expected.size and all(abs(made[i, k + 1] - expected[i, k]) < 1e-7 for i in range(len(rows)) for k in range(width))
    return vectors, found, basis


def test_components_are_the_eigenvectors(spark):
    rng = np.random.default_rng(0)
    rows = 100_000 + np.floor(rng.normal(size=(400, 20)) * np.linspace(500, 40, 20)).astype(np.int64)
    vectors, found, basis = check(spark, rows)
    assert np.allclose(np.abs(np.sum(found.basis * basis[:, :8], axis=0)), 1, atol=1e-10)
    exact = {r["vec_id"]: r["d"] for r in vectors.select("vec_id", whitening.squared_deviation(found).alias("d")).collect()}
    sums = [sum(map(int, c)) for c in rows.T]
    assert exact == {i: sum((len(rows) * int(x) - s) ** 2 for x, s in zip(r, sums, strict=True)) for i, r in enumerate(rows)}


def test_a_search_that_ends_early_misses_no_equal_deviation(spark):
    scale = np.concatenate((np.full(5, 60.0), np.full(3, 50.0), 30 * 0.8 ** np.arange(72)))
    rows = np.concatenate((np.diag(scale), -np.diag(scale)))
    check(spark, rows, "double", most=6)


@pytest.mark.parametrize("rows", [np.arange(12).reshape(3, 4) ** 2, np.repeat([[1, 2, 3], [3, 1, 0]], 5, axis=0), np.arange(5).reshape(5, 1), np.diag(np.full(12, 7))])
def test_few_or_repeated_rows(spark, rows):
    check(spark, rows)


def test_tables_without_variance(spark):
    for rows in (np.array([[4, 5]]), np.full((6, 3), 2)):
        vectors = table(spark, rows)
        found = whitening.components(vectors)
        assert found.n == len(rows) and not len(found.deviations) and whitening.whiten(vectors, found).collect() == []
    assert whitening.components(table(spark, np.zeros((1, 2), int)).limit(0)) is None


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [1.0, inf]), (7, [1.0]), (None, [3.0, 4.0])]
    kept = whitening.comparable(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vector")
    assert sorted(r["vec_id"] or 0 for r in kept.collect()) == [0, 1, 1]

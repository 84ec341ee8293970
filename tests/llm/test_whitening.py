"""Eigenvalues by contour integration, and whitened embeddings against a plain numpy version."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerforge.llm.contour_eigen import largest_eigenpairs
from ledgerforge.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, x string, place int"


@pytest.mark.parametrize("size, rank", [(1, 1), (6, 2), (30, 30), (64, 80)])
def test_largest_eigenpairs_equal_a_full_solution(size, rank):
    factor = np.random.default_rng(size).standard_normal((size, rank))
    matrix = factor @ factor.T
    values, vectors = largest_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][:min(16, size, rank)]
    np.testing.assert_allclose(values, expected, rtol=1e-11)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-10 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("values", [[3.0] * 20, [1.0] * 5 + [2.0] * 15, [0.0] * 4, [5.0, 5.0 - 1e-12, 1.0]])
def test_equal_eigenvalues_are_all_found(values):
    found, vectors = largest_eigenpairs(np.diag(values), 7)
    np.testing.assert_allclose(found, [value for value in sorted(values, reverse=True) if value][:7], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitening_equals_a_plain_version_and_leaves_unusable_rows_out(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 5)).astype(np.float32) * [1, 2, 3, 4, 5]
    usable = [(number, vector.tolist()) for number, vector in enumerate(vectors)]
    usable += [(0, usable[7][1]), (None, usable[8][1]), *[(400 + number, usable[9][1]) for number in range(50)]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [1.0, 2.0]]
    rows = [(vec_id, vector, "a", 1) for vec_id, vector in usable + [(900, vector) for vector in odd]]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()
    assert len(found) == 5 * len(usable) and set(found["component"]) == {1, 2, 3, 4, 5}

    grid = np.floor(64 * np.array([vector for _, vector in usable], np.float32).astype(np.float64)) + 1_000_000
    fit = np.unique(grid, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (grid - fit.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    for vec_id, place in ((5, 5), (420, 320)):
        own = found[found["vec_id"] == vec_id].sort_values("component")
        np.testing.assert_allclose(np.abs(own["whitened"]), np.abs(expected[place]), rtol=1e-6)
        np.testing.assert_allclose(own["explained"], values[::-1] / values.sum(), rtol=1e-9)
        away = [len(fit) * int(entry) - int(total) for entry, total in zip(grid[place], fit.sum(axis=0))]
        assert set(own["deviation"]) == {sum(entry * entry for entry in away)} and set(own["n"]) == {len(fit)}
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_tables_without_variance_have_no_components(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0], "a", 1)] * 3, SCHEMA)).count() == 0

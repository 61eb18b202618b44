"""Whitening against numpy's own decompositions, on invented vectors."""

import math

import numpy as np
import pytest

from meterline.llm.whitening import orthogonal_columns, triangular_factor, whiten_vectors


@pytest.mark.parametrize(("size", "rank"), [(40, 40), (9, 9), (12, 5), (1, 1), (3, 2)])
def test_eigenvalues_keep_their_precision_however_small(size, rank):
    # The columns differ in length by up to ten powers of ten.
    columns = np.linalg.qr(np.random.default_rng(size).normal(size=(size, rank)))[0] * np.logspace(0, -4, rank)
    factor = triangular_factor(columns @ columns.T)
    assert factor.shape[1] == rank and np.allclose(factor @ factor.T, columns @ columns.T, atol=1e-15)
    rotated = orthogonal_columns(factor)
    assert np.allclose((rotated**2).sum(axis=0), np.logspace(0, -8, rank), rtol=1e-6)
    unit = rotated / np.linalg.norm(rotated, axis=0)
    assert np.allclose(unit.T @ unit, np.eye(rank), atol=1e-12)


def test_whitened_values_equal_a_direct_computation(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5])
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7].tolist(), "a copy", 0) for i in range(200)]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1e300] * 6, [1.0], []]
    rows += [(2000 + i, v, "odd", 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string, n int")
    found = whiten_vectors(table, 4).toPandas()
    assert sorted(found["vec_id"].unique()) == [*range(300), *range(1000, 1200)]

    grid = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    centred = grid - grid.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = found.pivot(index="vec_id", columns="component", values="whitened")
    signs = np.sign((white.loc[:299].to_numpy() * expected).sum(axis=0))
    assert np.allclose(white.loc[:299].to_numpy() * signs, expected, atol=1e-9)
    assert np.allclose(white.loc[1000:].to_numpy(), white.loc[7].to_numpy())
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {300}
    one = found[found["vec_id"] == 5]
    assert set(one["deviation"]) == {int(((300 * grid[5] - grid.sum(axis=0)) ** 2).sum())}
    assert np.allclose(one.sort_values("component")["explained"], values[::-1][:4] / values.sum())


def test_vectors_without_variance_and_empty_tables_give_nothing(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten_vectors(table).collect() == []
    assert whiten_vectors(table.limit(0)).collect() == []
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.component, round(abs(r.whitened), 9), r.explained) for r in whiten_vectors(two).collect()] == [(1, 1.0, 1.0)] * 2

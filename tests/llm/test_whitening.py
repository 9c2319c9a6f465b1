"""Whitening against exact fractions and the library's eigenvalues. All vectors are made up."""

from fractions import Fraction

import numpy as np
import pytest

from clickflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, whitened int"


def scaled(vectors):
    return np.floor(np.asarray(vectors, np.float32).astype(float) * 1024).astype(int) + 100_000


def table(spark, vectors, partitions=5):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def test_factorisation_keeps_small_eigenvalues():
    """Eigenvalues over eight orders of magnitude, and a matrix without full rank."""
    draw = np.random.default_rng(1)
    basis, _ = np.linalg.qr(draw.normal(size=(33, 33)))
    for values in (10.0 ** -np.linspace(0, 8, 33), np.r_[np.ones(4), np.zeros(29)]):
        matrix = (basis * values) @ basis.T
        factor = whitening.triangular_factor(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-14)
        columns = whitening.orthogonal_columns(factor)
        found = (columns ** 2).sum(0)
        assert np.allclose(found, values[values > 0], rtol=1e-6)
        unit = columns / np.sqrt(found)
        assert np.abs(unit.T @ unit - np.eye(len(found))).max() < 1e-12


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(700, 12)) * np.linspace(0.01, 1, 12)) @ draw.normal(size=(12, 12))
    bad = [None, [], [1.0] * 11, [np.nan] + [0.0] * 11, [np.inf] + [0.0] * 11, [None] + [0.0] * 11, [1e30] * 12]
    vectors = table(spark, [*good, *bad])
    model = whitening.Whitening(vectors, components=5)
    found = sorted(model.apply(vectors).collect())
    x = scaled(good)
    assert [r.vec_id for r in found] == list(range(700)) and model.rows == 700
    sums = x.sum(0)
    assert [r.deviation for r in found] == [sum(int(700 * v - s) ** 2 for v, s in zip(row, sums)) for row in x]
    centred = np.array([[float(Fraction(int(700 * v - s), 700)) for v, s in zip(row, sums)] for row in x])
    values, directions = np.linalg.eigh(centred.T @ centred / 700)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert np.allclose(model.values, values, rtol=1e-10)
    expected, whitened = centred @ directions / np.sqrt(values), np.array([r.whitened for r in found])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9)
    assert model.identity_error < 1e-10


def test_deviations_beyond_64_bits_are_null(spark):
    vectors = table(spark, [[1e8, 0.0], [-1e8, 1.0], [1.0, 0.5], [0.0, 0.0]], 1)
    found = sorted(whitening.Whitening(vectors).apply(vectors).collect())
    assert found[0].deviation is None and found[2].deviation < 1 << 63


@pytest.mark.parametrize("vectors", [[], [None, []], [[np.nan, 1.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    """No rows without usable vectors; no components where all are equal."""
    df = table(spark, vectors)
    found = whitening.Whitening(df).apply(df).collect()
    assert [list(r.whitened) for r in found] == [[]] * (len(vectors) if len(vectors) == 3 else 0)

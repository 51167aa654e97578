"""Whitening against numpy's eigenvectors and plain whole-number sums."""

import math

import numpy as np
import pytest

from farelake.llm.whitening import fit_whitening, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id bigint, vector array<double>, note string"


def _grid(vector):
    return [math.floor(64 * c) + 1_000_000 for c in vector]


def test_whitened_rows_match_plain_sums(spark):
    random = np.random.default_rng(3)
    mixing = random.standard_normal((6, 6))
    rows = [(i, (random.standard_normal(6) @ mixing).tolist(), "x") for i in range(300)]
    # Rows made up to be odd: copies, a null vector, null, NaN and infinite entries, another length.
    odd = [None, [None] + [0.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0], []]
    table = spark.createDataFrame(rows + [(400, rows[0][1], "copy"), (401, rows[0][1], None)] + [(500 + i, v, "odd") for i, v in enumerate(odd)], SCHEMA)
    model = fit_whitening(table, components=4)
    got = {r.vec_id: r for r in whiten(table, model).collect()}
    assert set(got) == set(range(300)) | {400, 401}

    fit = np.array(sorted({tuple(_grid(v)) for _, v, _ in rows}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    assert (model.rows, model.sums) == (n, tuple(sums)) and model.identity_error < 1e-9
    centred = (fit - sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    for vec_id, vector, _ in rows:
        x = np.array(_grid(vector), dtype=object)
        assert int(got[vec_id].deviation) == sum((n * x - sums) ** 2)
        plain = (x - sums / n).astype(float) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(got[vec_id].whitened), np.abs(plain), atol=1e-8)
    assert got[400].whitened == got[0].whitened


def test_tables_without_usable_or_different_vectors(spark):
    assert fit_whitening(spark.createDataFrame([], SCHEMA)) is None
    assert fit_whitening(spark.createDataFrame([(1, [math.nan], ""), (2, None, "")], SCHEMA)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], SCHEMA)
    model = fit_whitening(same)
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in whiten(same, model).collect()] == [(1, 0, []), (2, 0, []), (None, 0, [])]


@pytest.mark.parametrize("rank, size", [(1, 1), (3, 8), (8, 8), (5, 7)])
def test_components_of_low_rank_and_widely_scaled_matrices(rank, size):
    random = np.random.default_rng(rank * size)
    factor = random.standard_normal((size, rank)) * 10.0 ** random.integers(-4, 4, (size, 1))
    matrix = factor @ factor.T
    assert np.allclose(pivoted_cholesky(matrix) @ pivoted_cholesky(matrix).T, matrix, rtol=1e-10, atol=1e-11 * np.trace(matrix))
    values, vectors = principal_components(matrix)
    assert len(values) == rank and np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])

from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import create_embeddings_df, with_conflicting_columns
from tests.support.results import rows_of
from tollbook.errors import DataError
from tollbook.llm.whitening import (
    fit_whitening,
    compute_whitening_error,
    orthogonalize,
    pivoted_cholesky,
    whiten,
)


def generate_correlated_vectors(seed: int, count: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, n_dims)) @ rng.normal(size=(n_dims, n_dims))


def test_matches_dense_eigendecomposition_with_large_offset(spark):
    vectors = np.floor(10 * generate_correlated_vectors(1, 300, 9))
    embeddings_df = create_embeddings_df(
        spark, enumerate((vectors + 1e12).tolist()), "DOUBLE"
    ).repartition(5)
    model = fit_whitening(embeddings_df, n_components=6)

    centred = vectors - vectors.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = centred @ components[:, :2:-1] / np.sqrt(variances[:2:-1])
    whitened_df = whiten(embeddings_df, model)
    actual = np.array(
        [vector for _, vector in rows_of(whitened_df, "vec_id", "whitened")]
    )
    assert model.explained == pytest.approx(
        variances[:2:-1] / variances.sum(), rel=1e-12
    )
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-10
    )
    assert compute_whitening_error(whitened_df) < 1e-12


@pytest.mark.parametrize(
    ("width", "rank"), [(1, 1), (2, 2), (7, 7), (64, 64), (20, 6), (5, 0)]
)
def test_cholesky_factor_is_triangular_rank_revealing_and_yields_eigenvectors(
    width, rank
):
    sample = np.random.default_rng(width).normal(size=(rank, width))
    matrix = sample.T @ sample
    factor = pivoted_cholesky(matrix, 1e-12)
    assert factor.shape == (width, rank) and factor @ factor.T == pytest.approx(
        matrix, abs=1e-10
    )
    assert (factor == 0).sum(axis=0).tolist() == list(range(rank))

    eigenvectors = orthogonalize(factor)
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * (eigenvectors**2).sum(axis=0), abs=1e-10
    )


def test_whitening_is_accurate_across_variance_scales(spark):
    scaled_vectors = generate_correlated_vectors(2, 200, 6) * [
        1e-9,
        1e9,
        1,
        1e-4,
        1e5,
        1e-12,
    ]
    embeddings_df = create_embeddings_df(
        spark, enumerate(scaled_vectors.tolist()), "DOUBLE"
    )
    model = fit_whitening(embeddings_df)
    assert (
        len(model.variances) == 6
        and compute_whitening_error(whiten(embeddings_df, model)) < 1e-9
    )


def test_drops_zero_variance_components(spark):
    a, b = generate_correlated_vectors(3, 50, 2).round(1).T
    embeddings_df = create_embeddings_df(
        spark, enumerate(np.c_[a, b, a + b, 0 * a + 4, a].tolist()), "DOUBLE"
    )
    model = fit_whitening(embeddings_df)
    assert len(model.variances) == 2 and model.explained.sum() == pytest.approx(1)
    assert compute_whitening_error(whiten(embeddings_df, model)) < 1e-12


def test_handles_edge_case_rows(spark):
    unit_square_rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (None, [1]),
        (None, [1]),
        (3, [0, 1]),
        (4, [0, 1]),
    ]
    unit_square_rows += [(5, []), (6, [0, 0])]
    invalid_rows = enumerate([None, [None, 1], [nan, 1], [inf, 1, 1]], start=7)
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*unit_square_rows, *invalid_rows]).selectExpr(
            "*", "0 AS whitened"
        )
    )
    model = fit_whitening(embeddings_df)
    assert model.centre.count == 8 and model.variances.tolist() == [0.25, 0.25]

    whitened_df = whiten(embeddings_df, model)
    assert whitened_df.columns == embeddings_df.columns
    expected = [
        [1, 1],
        [1, 1],
        [-1, 1],
        [-1, 1],
        [-1, -1],
        [-1, -1],
        *4 * [None],
        [1, -1],
        [1, -1],
    ]
    assert [
        vector for _, vector in rows_of(whitened_df, "vec_id", "whitened")
    ] == expected
    extra_dim_df = create_embeddings_df(spark, [(1, [1, 0, 99])])
    assert rows_of(whiten(extra_dim_df, model), "whitened") == [([1, -1],)]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[2.5, 1]], [[2.5, 1]] * 3])
def test_empty_or_constant_input_yields_no_components(spark, vectors):
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    whitened_df = whiten(embeddings_df, fit_whitening(embeddings_df))
    assert rows_of(whitened_df, "whitened") == [
        (None if v is None else [],) for v in vectors
    ]
    assert compute_whitening_error(whitened_df) == 0


def test_rejects_vector_exceeding_max_dimensions(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1.0]), (2, [1.0] * 100_000)])
    with pytest.raises(DataError, match="max_dimensions"):
        fit_whitening(embeddings_df)

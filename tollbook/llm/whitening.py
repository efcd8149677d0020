"""PCA whitening: centre embeddings and scale each principal component to unit variance.

Spark computes the mean first and then the scatter matrix of the centred vectors, so a large common
offset causes no precision loss. Only these aggregates are collected to the driver, and their size
depends only on the number of dimensions.

A pivoted Cholesky factorisation of the scatter matrix gives a triangular factor and its rank.
One-sided Jacobi rotations then orthogonalize the factor's columns. Their squared norms are the
eigenvalues and their directions are the principal components, with the same relative accuracy for
small and large ones (Veselić and Hari, 1989; Demmel and Veselić, 1992).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.errors import DataError
from tollbook.functions.columns import aliased_columns
from tollbook.llm.vectors import as_matrix, as_vectors, split_batches, is_finite
from tollbook.sources.shipping import ship_package

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 100
_ENTRY_SCHEMA = "place BIGINT, value DOUBLE"


class CentringStats(NamedTuple):
    """The mean of `count` vectors, stored as one of them (`origin`) and summed `offsets` from it.

    This keeps sums of integer values exact. `pad` is the fill value for missing dimensions.
    """

    count: int
    origin: np.ndarray
    offsets: np.ndarray
    pad: float

    def subtract_from(self, vectors: pa.ListArray) -> np.ndarray:
        """Subtract the mean from each vector, dropping dimensions beyond those of the mean."""
        n_dims = len(self.origin)
        matrix = as_matrix(pc.list_slice(vectors, 0, n_dims or 1), n_dims, self.pad)
        return matrix[:, :n_dims] - self.origin - self.offsets / max(self.count, 1)


class Whitening(NamedTuple):
    """A fitted whitening model.

    The columns of `components` are unit vectors, ordered by descending `variances`.
    `total_variance` is the variance summed over all input dimensions.
    """

    centre: CentringStats
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    pad: float = 0,
    max_dimensions: int = 4096,
) -> Whitening:
    """Fit the top principal components of `embedding`, using the population covariance.

    Null vectors and vectors with null or non-finite elements are skipped, shorter vectors are
    padded with `pad`, and duplicate rows are all counted. Zero-variance directions cannot be
    whitened and are dropped, so empty input or identical vectors yield no components. Components
    with equal variance form an arbitrary orthogonal basis. Each component's largest-magnitude entry
    is positive. Other columns are ignored.

    Each task holds a d x d matrix for d dimensions, so a vector longer than `max_dimensions` raises
    `DataError`.
    """
    centre, covariance = compute_covariance(df, "embedding", pad, max_dimensions)
    # Summing the scatter matrix accumulates rounding error; residuals below that level are noise.
    tolerance = _EPSILON * 16 * (len(covariance) + np.log2(centre.count + 1))
    columns = orthogonalize(pivoted_cholesky(covariance, tolerance))
    norms = np.linalg.norm(columns, axis=0)
    top_indices = np.argsort(-norms, kind="stable")[:n_components]
    components = columns[:, top_indices] / norms[top_indices]
    components *= [np.sign(max(component, key=abs)) for component in components.T]
    return Whitening(
        centre, components, norms[top_indices] ** 2, float(covariance.trace())
    )


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add `whitened`: each `embedding` centred, projected and scaled to unit variance.

    Replaces any existing `whitened` column. The result is null for vectors that fitting would skip.
    Dimensions beyond those of the model are ignored. All rows are preserved, with no shuffle.
    """
    ship_package(df.sparkSession)
    projection = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches, len(projection)):
            yield as_vectors(
                model.centre.subtract_from(batch) @ projection, batch.is_null()
            )

    valid_embedding = F.expr(f"IF({is_finite()}, embedding, NULL)")
    return df.withColumn(
        "whitened", F.arrow_udf(project, "ARRAY<DOUBLE>")(valid_embedding)
    )


def compute_whitening_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity."""
    _, covariance = compute_covariance(whitened_df, "whitened")
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_covariance(
    df: DataFrame, column: str, pad: float = 0, max_dimensions: int = 4096
) -> tuple[CentringStats, np.ndarray]:
    """Compute the mean and covariance of a column's finite vectors, in one pass each."""
    ship_package(df.sparkSession)
    vectors_df = df.select(F.col(column).alias("vector")).filter(is_finite("vector"))
    centre = _compute_centring_stats(vectors_df, pad, max_dimensions)
    scatter_df = vectors_df.mapInArrow(
        partial(_compute_partition_scatter, centre), _ENTRY_SCHEMA
    )
    covariance = np.zeros(2 * centre.origin.shape)
    upper = np.triu_indices_from(covariance)
    covariance[upper] = covariance.T[upper] = _sum_entries(scatter_df) / max(
        centre.count, 1
    )
    if not np.isfinite(covariance).all():
        raise DataError("the vectors are so long that their covariance overflows")
    return centre, covariance


def pivoted_cholesky(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a factor L with L @ L.T = `matrix`, triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is at most `tolerance` times its original variance is treated as linearly dependent, so the
    number of columns in L is the numerical rank.
    """
    factor = np.zeros_like(matrix)
    residual_variance = matrix.diagonal().copy()
    remaining_mask = np.ones(len(matrix), bool)
    for rank in range(len(matrix)):
        eligible = remaining_mask & (residual_variance > tolerance * matrix.diagonal())
        if not eligible.any():
            return factor[:, :rank]
        pivot = np.where(eligible, residual_variance, 0).argmax()
        residual = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[remaining_mask, rank] = residual[remaining_mask] / np.sqrt(
            residual_variance[pivot]
        )
        residual_variance -= factor[:, rank] ** 2
        remaining_mask[pivot] = False
    return factor


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the columns of a factor L with Jacobi rotations, preserving L @ L.T."""
    columns = factor.T.copy()
    for _ in range(_MAX_SWEEPS):
        cosines = [
            _apply_jacobi_rotations(columns, *pairs)
            for pairs in _round_robin_pairs(len(columns))
        ]
        if max(cosines, default=0) <= _EPSILON * len(factor):
            return columns.T
    raise DataError("the Jacobi rotations do not converge")


def _round_robin_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each column index pair once, in rounds of disjoint pairs that can rotate together."""
    indices = np.arange(n_columns + n_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left, right) < n_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray
) -> float:
    """Orthogonalize each column pair in place, using the smallest rotation angle.

    Returns the largest absolute cosine before rotation. Tiny rotations are not skipped, because
    they determine a low-variance component's entries in high-variance dimensions.
    """
    a, b = columns[left], columns[right]
    aa = np.vecdot(a, a)
    bb = np.vecdot(b, b)
    ab = np.vecdot(a, b)
    half_diff = (bb - aa) / 2
    divisor = half_diff + np.copysign(np.hypot(half_diff, ab), half_diff)
    tangent = (ab / np.where(ab == 0, 1, divisor))[:, None]
    columns[left] = (a - tangent * b) / np.hypot(1, tangent)
    columns[right] = (b + tangent * a) / np.hypot(1, tangent)
    return (np.abs(ab) / np.sqrt(aa) / np.sqrt(bb)).max(initial=0)


def _compute_centring_stats(
    df: DataFrame, pad: float, max_dimensions: int
) -> CentringStats:
    # One element past the limit is enough to detect an oversized vector.
    df = df.select(*aliased_columns(vector=f"slice(vector, 1, {max_dimensions + 1})"))
    origin = np.array([x for (vector,) in df.take(1) for x in vector], np.float64)
    sum_offsets = partial(_sum_partition_offsets, origin, pad, max_dimensions)
    count, *sums = _sum_entries(df.mapInArrow(sum_offsets, _ENTRY_SCHEMA)).tolist() or [
        0
    ]
    if len(sums) > max_dimensions:
        raise DataError(
            f"a vector has more than max_dimensions = {max_dimensions} components"
        )
    origin = np.pad(origin, (0, len(sums) - len(origin)), constant_values=pad)
    return CentringStats(int(count), origin, np.array(sums), pad)


def _sum_partition_offsets(
    origin: np.ndarray, pad: float, widest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's vector count, then its per-dimension sums of offsets from `origin`."""
    for batch in split_batches(batches, widest):
        matrix = as_matrix(batch["vector"], len(origin), pad)
        matrix -= np.pad(
            origin, (0, matrix.shape[1] - len(origin)), constant_values=pad
        )
        yield _to_entry_batch(np.append(len(matrix), matrix.sum(axis=0)))


def _compute_partition_scatter(
    centre: CentringStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scatter = np.zeros(2 * centre.origin.shape)
    for batch in split_batches(batches, len(scatter)):
        centred = centre.subtract_from(batch["vector"])
        scatter += centred.T @ centred
    yield _to_entry_batch(scatter[np.triu_indices_from(scatter)])


def _to_entry_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"place": np.arange(len(values)), "value": values})


def _sum_entries(entries_df: DataFrame) -> np.ndarray:
    """Merge partial sums in a shuffle, so the collected size does not depend on the task count."""
    totals = (
        entries_df.groupBy("place").agg(*aliased_columns(value="sum(value)")).toArrow()
    )
    return totals.sort_by("place")["value"].to_numpy()

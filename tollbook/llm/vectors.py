"""Conversions between vector columns and matrices, in batches of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VALUES_PER_BATCH = 1 << 20


def is_finite(vector_col: str = "embedding") -> str:
    """Build a SQL predicate that rejects null vectors and those with null, infinite or NaN values."""
    return f"(forall({vector_col}, x -> abs(double(x)) < double('Infinity')) IS TRUE)"


def quantize(scale: int, vector_col: str = "embedding") -> str:
    """Build a SQL expression that scales and floors a vector, or yields null if it is not finite."""
    return f"IF({is_finite(vector_col)}, transform({vector_col}, x -> floor({scale} * double(x))), NULL)"


def as_matrix(
    vectors: pa.ListArray,
    min_width: int = 0,
    fill_value: float = 0,
    dtype: type = np.float64,
) -> np.ndarray:
    """Stack vectors as rows of at least `min_width` columns, padding with `fill_value`."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=min_width)), fill_value, dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def as_vectors(
    matrix: np.ndarray, null_mask: pa.BooleanArray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def split_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of a matrix with `values_per_row` columns."""
    batch_size = max(_VALUES_PER_BATCH // max(values_per_row, 1), 1)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )

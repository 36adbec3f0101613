"""Column functions for embeddings, and conversions between Arrow arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, forall, lit

from tickwright.functions import ColumnOrName
from tickwright.llm import arrays


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def squared_norm(vector: ColumnOrName) -> Column:
    """Return the squared L2 norm of a vector as a double."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: maximum length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = arrays.list_lengths(vectors)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    clipped_lengths = np.minimum(lengths, width)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        arrays.concat_ranges(starts, clipped_lengths)
    ]
    return matrix


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return arrays.to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

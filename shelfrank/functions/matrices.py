"""Executor-side conversions between Arrow list columns and NumPy matrices."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

# Maximum number of score matrix entries that a task holds in memory at once.
_SCORES_PER_CHUNK = 2**18


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists, or of :func:`to_bytes` output, to a matrix with one row per value.

    If ``dtype`` is None, the stored precision is preserved.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type in (pa.binary(), pa.large_binary()):
        values = np.frombuffer(
            b"".join(column.to_numpy(zero_copy_only=False)), np.float32
        )
    else:
        values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(
        len(column), -1 if len(column) else 0
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes."""
    return pa.array(
        [row.tobytes() for row in matrix.astype(np.float32, copy=False)], pa.binary()
    )


def append_rows(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Append rows in place to avoid holding two copies of the matrix in memory.

    The matrix must have no views. An empty matrix accepts rows of any shape and dtype.
    """
    if not (num_existing := len(matrix)):
        return rows.copy()
    matrix.resize((num_existing + len(rows), *matrix.shape[1:]), refcheck=False)
    matrix[num_existing:] = rows
    return matrix


def runs(sorted_values: np.ndarray) -> dict[int, slice]:
    """Map each distinct value of an ascending array to the slice it occupies."""
    values, starts = np.unique(sorted_values, return_index=True)
    return dict(
        zip(
            values.tolist(),
            map(slice, starts.tolist(), [*starts[1:].tolist(), len(sorted_values)]),
        )
    )


def group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group the rows of ``batches`` by ``column``, which must be sorted in ascending order."""
    slices = (
        batch[run]
        for batch in batches
        for run in runs(batch[column].to_numpy()).values()
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def split_row_chunks(matrix: np.ndarray, num_vectors: int) -> list[np.ndarray]:
    """Split a matrix into row chunks to limit the size of each chunk's product with ``num_vectors`` vectors."""
    return np.array_split(
        matrix,
        max(
            1,
            min(len(matrix), math.ceil(len(matrix) * num_vectors / _SCORES_PER_CHUNK)),
        ),
    )


def safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the row L2 norms as a column vector. Zero norms become 1, so zero rows stay zero after division."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.where(norms > 0, norms, 1)


def to_normalized_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to a matrix with L2-normalized rows, so dot products are cosine similarities."""
    matrix = to_matrix(column)
    return matrix / safe_row_norms(matrix)


def sum_rows_by_group(
    matrix: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows in each of ``num_groups`` groups, given each row's group id."""
    num_cols = matrix.shape[-1]
    flat_indices = group_ids.reshape(-1, 1).astype(np.int64) * num_cols + np.arange(
        num_cols
    )
    return np.bincount(
        flat_indices.ravel(), matrix.ravel(), num_groups * num_cols
    ).reshape(num_groups, num_cols)

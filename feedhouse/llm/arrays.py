"""Conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // len(lists))


def to_padded_matrix(lists: pa.Array, padding: np.ndarray) -> np.ndarray:
    """Convert variable-length lists to a matrix, right-padding each row with its value from `padding`."""
    lengths = np.asarray(pc.list_value_length(lists))
    matrix = np.repeat(padding[:, None], lengths.max(initial=0), axis=1)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(lists)
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_entries(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists into parallel arrays of row indices and values."""
    return np.repeat(
        np.arange(len(lists)), np.asarray(pc.list_value_length(lists))
    ), np.asarray(pc.list_flatten(lists))


def from_entries(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The entries must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

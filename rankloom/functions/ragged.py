"""Vectorized operations on variable-length lists in an Arrow batch, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Approximate row length above which a per-row NumPy call is worth its overhead.
LONG_ROW_THRESHOLD = 100


class RaggedLayout:
    """Row lengths and offsets of a ragged array: row i spans the next `lengths[i]` elements."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])

    @classmethod
    def of(cls, list_column: ArrowColumn) -> tuple[RaggedLayout, ArrowColumn]:
        """Return the layout and flattened values of a list column, treating null lists as empty."""
        lengths = pc.list_value_length(list_column).fill_null(0)
        return cls(lengths.to_numpy()), pc.list_flatten(list_column)

    @cached_property
    def row(self) -> np.ndarray:
        """The row index of each element."""
        return self.per_entry(np.arange(len(self.lengths)))

    @property
    def place(self) -> np.ndarray:
        """The 0-based position of each element within its row."""
        return np.arange(self.offsets[-1]) - self.per_entry(self.offsets[:-1])

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.lengths, axis=0)

    def where(self, mask: np.ndarray) -> RaggedLayout:
        """Return the layout after filtering the flat elements with a boolean mask."""
        return RaggedLayout(self.sum(mask.astype(np.int64)))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each row's elements with `ufunc`; empty rows yield zeros."""
        result = np.zeros((len(self.lengths), *values.shape[1:]), values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty], axis=0)
        return result

    def sum(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, values)

    def softmax(self, scores: np.ndarray) -> np.ndarray:
        weights = np.exp(scores - self.per_entry(self.reduce(np.maximum, scores)))
        return weights / self.per_entry(self.sum(weights))

    def smallest(self, values: np.ndarray, k: int) -> tuple[RaggedLayout, np.ndarray]:
        """Return the layout and flat indices of each row's k smallest values, stably sorted."""
        # Prune long rows first, since selecting the k-th value is cheaper than a full sort.
        is_candidate = np.ones(len(values), bool)
        for row in np.flatnonzero(self.lengths > k + LONG_ROW_THRESHOLD):
            row_slice = slice(self.offsets[row], self.offsets[row + 1])
            is_candidate[row_slice] = (
                values[row_slice] <= np.partition(values[row_slice], k - 1)[k - 1]
            )
        pruned_layout = self.where(is_candidate)
        candidate_indices = np.flatnonzero(is_candidate)
        row_indices = pruned_layout.row.astype(np.min_scalar_type(len(self.lengths)))
        sorted_indices = candidate_indices[
            np.lexsort((values[candidate_indices], row_indices))
        ]
        return (
            RaggedLayout(np.minimum(self.lengths, k)),
            sorted_indices[pruned_layout.place < k],
        )

    def padded(self, values: np.ndarray, width: int, padding: str) -> np.ndarray:
        """Zero-pad or truncate rows into a matrix, at the start for 'pre' or the end for 'post'."""
        col_indices = self.place
        if padding == "pre":
            col_indices += self.per_entry(width - self.lengths)
        in_bounds = (col_indices >= 0) & (col_indices < width)
        matrix = np.zeros((len(self.lengths), width, *values.shape[1:]), values.dtype)
        matrix[self.row[in_bounds], col_indices[in_bounds]] = values[in_bounds]
        return matrix

    def lists(self, values: np.ndarray | ArrowColumn) -> pa.ListArray:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def runs(self, max_entries: int) -> Iterator[tuple[int, int]]:
        """Split the rows into contiguous (start, end) chunks of about `max_entries` elements."""
        chunk_ids = self.offsets[:-1] // max_entries
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(),
            len(self.lengths),
        ]
        return zip(boundaries, boundaries[1:])


def to_matrix(vectors: ArrowColumn, width: int, dtype: type = np.float64) -> np.ndarray:
    """Convert a list column to a matrix. Every list must have exactly `width` elements."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.astype(dtype, copy=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return RaggedLayout(np.full(len(matrix), matrix.shape[1])).lists(matrix.ravel())


def append_zero_row(matrix: np.ndarray) -> np.ndarray:
    """Append a row of zeros, so that index -1 (a missing key) selects a zero vector."""
    return np.concatenate([matrix, np.zeros((1, *matrix.shape[1:]), matrix.dtype)])


def find(keys: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each key in `value_set`, or -1 if it is missing. Nulls never match."""
    if len(value_set) > 2 * len(keys) and keys.type == value_set.type:
        # Build the hash table on the shorter column and only scan the longer one.
        is_match = pc.is_in(value_set, keys, skip_nulls=True)
        match_indices = np.append(
            np.flatnonzero(is_match.to_numpy(zero_copy_only=False)), -1
        )
        return match_indices.astype(np.int32)[
            _index_in(keys, value_set.filter(is_match))
        ]
    return _index_in(keys, value_set)


def _index_in(keys: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    return pc.index_in(keys, value_set, skip_nulls=True).fill_null(-1).to_numpy()


def table_to_columns(table: pa.Table) -> dict[str, ArrowColumn]:
    return dict(zip(table.column_names, table.columns))

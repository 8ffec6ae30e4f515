"""Ragged arrays: variable-length rows stored in one flat array, for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one half-open range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets_buffer, data_buffer = filled.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, null: int = 0) -> RaggedArray:
        """Build one row per numeric list. Null lists become empty rows, and null elements are filled with ``null``."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        return cls(
            pc.fill_null(lists.flatten(), null).to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def stacked(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of the given arrays. At least one array is required."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order. Indices may repeat."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def merged(self, group_offsets: np.ndarray) -> RaggedArray:
        """Merge each group of consecutive rows, delimited by ``group_offsets``, into a single row."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array, without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.offsets)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the rows, assigning codes from 0 in order of first appearance."""
        return self.to_binary().dictionary_encode().indices.to_numpy()


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

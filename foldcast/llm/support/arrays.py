"""NumPy helpers for vectorised processing of document batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The base must be odd to be invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """A Karp-Rabin rolling hash. After one pass, any span can be hashed in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        powers *= values.astype(np.uint64) + np.uint64(1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, _INVERSE_BASE, np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each ``[start, end)`` span. Equal spans get equal hashes regardless of position."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Return a zero-copy numeric view of a string or binary column that has no nulls."""
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in that order."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving all rows."""
        return RaggedArray(self.values[mask], lengths_to_bounds(mask)[self.bounds])

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``counts``, which holds one integer per value."""
        return np.diff(lengths_to_bounds(counts)[self.bounds])

    def distinct(self, limit: int) -> RaggedArray:
        """Return each row's sorted distinct values. All values must be in ``range(limit)``."""
        key_offsets = self.owners() * limit
        keys = np.sort(key_offsets + self.values)
        return RaggedArray(keys - key_offsets, self.bounds).where(mark_run_starts(keys))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)

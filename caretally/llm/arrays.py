"""NumPy helpers for processing the rows of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the given spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning the codes and the distinct values they index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_numpy()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into (start, stop) ranges by cumulative weight.

    A range may exceed ``limit``, but by less than the weight of its last row.
    """
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> RaggedArray:
        """View a string or binary column without nulls as rows of ``dtype`` values."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from a list column, treating null lists as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        offsets = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return RaggedArray(
            self.values[expand_spans(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def padded(self, fill_value, before: int = 0, after: int = 0) -> RaggedArray:
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``fill_value``."""
        indices = np.concatenate(
            [self.offsets[:-1].repeat(before), self.offsets[1:].repeat(after)]
        )
        offsets = self.offsets + (before + after) * np.arange(len(self.offsets))
        return RaggedArray(np.insert(self.values, indices, fill_value), offsets)

    def reduce(self, ufunc: np.ufunc, dtype=None) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def sums(self) -> np.ndarray:
        return self.reduce(
            np.add, np.float64 if self.values.dtype.kind == "f" else None
        )

    def histograms(self, num_bins: int) -> np.ndarray:
        """Count the occurrences of each value from 0 to ``num_bins - 1`` in each row."""
        counts = np.bincount(
            self.owners() * num_bins + self.values, minlength=len(self) * num_bins
        )
        return counts.reshape(len(self), num_bins)

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the sorted distinct values of each row and their counts within that row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = is_run_start(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        run_starts = np.flatnonzero(is_first)
        distinct = RaggedArray(
            values[run_starts], np.searchsorted(run_starts, self.offsets)
        )
        return distinct, np.diff(run_starts, append=len(values))

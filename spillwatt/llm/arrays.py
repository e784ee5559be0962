"""NumPy helpers for ragged arrays: sequences stored in one flat array, delimited by ``offsets``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier (2^64 divided by the golden ratio) and the two SplitMix64 finaliser constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric Arrow list array, treating null lists as empty."""
        return cls(to_numpy(pc.list_flatten(lists)), list_offsets(lists))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the sequence at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over views of all sequences."""
        return map(self.row, range(len(self.offsets) - 1))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each sequence by a boolean ``mask``."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each sequence, or 0 if it is empty."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(non_empty), *self.values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, copying only if necessary."""
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offsets of Arrow lists into their flattened values."""
    return lengths_to_offsets(to_numpy(pc.list_value_length(lists).fill_null(0)))


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return the integer range ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; an oversized item gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_CONSTANTS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_CONSTANTS[1]
    return values ^ (values >> np.uint64(31))


def rolling_hashes(sequences: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` hashes per sequence. Shorter sequences yield none."""
    count = max(len(sequences.values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(width):
        hashes += sequences.values[shift : shift + count]
        hashes *= HASH_MULTIPLIER
    starts = ragged_ranges(
        sequences.offsets[:-1], np.maximum(sequences.lengths - width + 1, 0)
    )
    return Ragged(hashes[starts.values], starts.offsets)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class SpanHasher:
    """Computes the polynomial hash of any span of a hash array in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(HASH_MULTIPLIER, len(values)), out=self._sums[1:])
        self._moves = _powers(pow(int(HASH_MULTIPLIER), -1, 1 << 64), len(values) + 1)

    def of(
        self, start: np.ndarray, end: np.ndarray, position: np.ndarray | int = 0
    ) -> np.ndarray:
        """Hash the span ``[start, end)`` as if it began at ``position`` in a sequence.

        The hashes of a sequence's parts, each at its own position, sum to the full sequence's hash.
        """
        return (self._sums[end] - self._sums[start]) * self._moves[start - position]

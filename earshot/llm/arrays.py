"""NumPy helpers for hashing, sorted-key lookups and ragged arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a stable lexicographic argsort of signed integer columns, most significant first.

    Direct sorts are much faster than indirect ones, so the varying bits are packed with the row
    index into as few 64-bit digits as possible, which are then sorted in LSD radix order.
    """
    order = np.arange(len(columns[0]))
    indices = order.view(np.uint64)
    index_bits = len(order).bit_length()
    digits, used_bits = [], 64
    for column in reversed(columns) if len(order) else ():
        values = (column.astype(np.int64, copy=False) - column.min()).view(np.uint64)
        width = int(values.max()).bit_length()
        while width:
            if used_bits == 64:
                digits = [*digits, np.zeros_like(indices)]
                used_bits = index_bits
            digits[-1] |= values << used_bits
            n_bits = min(width, 64 - used_bits)
            values = values >> n_bits
            width = width - n_bits
            used_bits = used_bits + n_bits
    for digit in digits:
        order = order[
            (np.sort(digit[order] | indices) & (1 << index_bits) - 1).view(np.int64)
        ]
    return order


def factorize(*chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and each value's index in them. Fast for low cardinality."""
    # Use the same allocator as NumPy so that each library can reuse memory freed by the other.
    encoded = pc.dictionary_encode(
        pa.chunked_array(chunks), memory_pool=pa.system_memory_pool()
    )
    uniques, inverse = np.unique(
        encoded.chunks[-1].dictionary.to_numpy(), return_inverse=True
    )
    return (
        uniques,
        inverse.astype(np.int32)[np.concatenate([c.indices for c in encoded.chunks])],
    )


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted ``keys``, and the matching key indices."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query in the sorted ``keys``, or ``default`` if it is missing."""
    found, indices = lookup_sorted(keys, queries)
    result = np.full(len(queries), default, dtype=values.dtype)
    result[found] = values[indices]
    return result


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def positions(self) -> RaggedArray:
        """Return each value's index within its list."""
        return self.holding(concat_ranges(0, self.lengths).astype(np.int32))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = self.holding(self.values.copy())
        for index in range(len(self)):
            sorted_lists[index].sort()
        return sorted_lists.where(is_run_start(sorted_lists.values, self.owners))

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros(len(self), dtype=non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array of the low 32 bits of each value, little-endian."""
        offsets = pa.array(4 * self.offsets, pa.int32()).buffers()[1]
        data = pa.py_buffer(self.values.astype("<u4"))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

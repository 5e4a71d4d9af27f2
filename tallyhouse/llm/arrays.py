"""Ragged arrays, hashing and batching for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """The bytes of a string or binary array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, null_item: int) -> RaggedArray:
        """The items of a list array; a null list is empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of(lists.flatten().fill_null(null_item).to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.of(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def filter(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values that ``keep`` marks."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Add up, for each row, amounts that run parallel to the values."""
        kind = np.float64 if amounts.dtype.kind == "f" else np.int64
        sums = np.zeros(len(self), kind)
        filled = np.flatnonzero(self.lengths)
        sums[filled] = np.add.reduceat(amounts, self.offsets[filled], dtype=kind)
        return sums

    def as_sets(self) -> RaggedArray:
        """Each row sorted and without repeats."""
        rows = RaggedArray(self.values.copy(), self.offsets)
        for row in rows:
            row.sort()
        first = run_start_mask(rows.values)
        first[self.offsets[:-1][self.lengths > 0]] = True
        return rows.filter(first)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Each row as the bytes that hold its values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one. The constants are those of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix64(mix64(first) ^ second)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, at least one, whose sizes add up to ``limit`` or less. A larger row is alone in its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while True:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        if (start := end) >= len(sizes):
            return


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts that are small enough to be turned into arrays with an entry per word or byte."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)

"""Ragged arrays: variable-length rows stored as flat values and offsets, used by tasks for texts, words and ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets are 64-bit and start at zero."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(
        cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Build a ragged array from the raw bytes of each row."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.of_lengths(
            np.frombuffer(b"".join(rows), dtype), lengths // np.dtype(dtype).itemsize
        )

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Return a view of an Arrow binary or string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Return a view of an Arrow list column, which must not contain nulls."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @classmethod
    def of_parts(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays."""
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray, dtype: DTypeLike = np.float64) -> np.ndarray:
        """Sum ``weights`` by row. ``weights`` must have one entry per value."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def portions(self, max_values: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield chunks of whole rows totalling at most ``max_values`` values. An oversized row gets its own chunk."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_values, "right"
                    )
                )
                - 1,
            )
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = stop

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        return RaggedArray.of_binary(
            self.to_large_binary().take(indices), self.values.dtype
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the unique rows and the inverse indices that map each original row to them."""
        encoded = self.to_large_binary().dictionary_encode()
        return (
            RaggedArray.of_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def split(self, split_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows before each value flagged in ``split_mask``. Return the parts and the bounds to ``join`` them."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def join(self, bounds: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``bounds`` into a single row."""
        return RaggedArray(self.values, self.offsets[bounds])

    def ended_with(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each row."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def to_large_binary(self) -> pa.Array:
        """Return a ``large_binary`` view of the rows' raw bytes for use with Arrow compute functions."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    def to_binary(self) -> pa.Array:
        """Return the rows' raw bytes as an Arrow array for a Spark binary column."""
        return self.to_large_binary().cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array for a Spark array column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> list[bytes]:
        """Return each row as a Python ``bytes`` object."""
        return self.to_large_binary().to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask

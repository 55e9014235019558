"""Ragged arrays: variable-length integer sequences or byte strings stored as values and offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which sequence n is `values[bounds[n]:bounds[n + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array) -> "Ragged":
        """Build from an Arrow list array, treating null lists as empty."""
        sizes = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(list_array.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def stack(cls, parts: list["Ragged"]) -> "Ragged":
        """Stack the rows of all parts vertically, in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    @classmethod
    def gather(cls, indexed_parts: list[tuple[np.ndarray, "Ragged"]]) -> "Ragged":
        """Reassemble split rows in their original order from (row indices, part) pairs."""
        row_indices = np.concatenate([indices for indices, _ in indexed_parts])
        inverse_order = np.empty(len(row_indices), np.int64)
        inverse_order[row_indices] = np.arange(len(row_indices))
        return cls.stack([part for _, part in indexed_parts]).take(inverse_order)

    @classmethod
    def concatenate(cls, *parts: "Ragged") -> "Ragged":
        """Concatenate sequences row by row. All parts must have the same number of rows."""
        count = len(parts) * len(parts[0].sizes)
        interleaved = np.arange(count).reshape(len(parts), -1).T.ravel()
        return (
            cls.stack(list(parts))
            .take(interleaved)
            .regroup(np.arange(0, count + 1, len(parts)))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray | pa.Array) -> "Ragged":
        """Select the sequences at `indices`, which may contain duplicates."""
        selected = pa.LargeListArray.from_arrays(self.bounds, self.values).take(indices)
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Return one sequence for each [start, stop) range of the flat values."""
        offsets = sizes_to_offsets(stops - starts)
        indices = np.repeat(starts - offsets[:-1], stops - starts) + np.arange(
            offsets[-1]
        )
        return Ragged(self.values[indices], offsets)

    def regroup(self, group_offsets: np.ndarray) -> "Ragged":
        """Merge the rows between consecutive `group_offsets` into one sequence per group."""
        return Ragged(self.values, self.bounds[group_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence."""
        return np.diff(sizes_to_offsets(self.values)[self.bounds])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """View each sequence's raw bytes as one binary value, so that Arrow can hash it."""
        return ragged_bytes_to_arrow(
            self.values.view(np.uint8), self.bounds * self.values.itemsize
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def arrow_to_ragged_bytes(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of an Arrow string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buf, data_buf = strings.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return Ragged(
        np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_bytes_to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `arrow_to_ragged_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def spell(sequences: Ragged, vocab: pa.Array) -> pa.Array:
    """Decode each sequence of indices by joining its `vocab` entries without a separator."""
    return ragged_bytes_to_arrow(
        *arrow_to_ragged_bytes(vocab.take(sequences.values)).regroup(sequences.bounds)
    )

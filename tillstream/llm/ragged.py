"""Ragged arrays stored as NumPy values and offsets, for vectorised processing of Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class Ragged:
    """A ragged array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``; no value is unused."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of a string or binary array that has no nulls."""
        _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray, lengths: np.ndarray | None = None) -> "Ragged":
        """Select the lists at ``indices``, optionally truncated to ``lengths``."""
        starts = self.offsets[indices]
        if lengths is None:
            lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.starts, other.offsets + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def count(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` within each list, given one boolean or integer weight per value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def as_sets(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for values in ordered:
            values.sort()
        mask = np.ones(len(self.values) + 1, bool)
        mask[1:-1] = ordered.values[1:] != ordered.values[:-1]
        mask[self.offsets] = True
        return Ragged(
            ordered.values[mask[:-1]], lengths_to_offsets(mask[:-1])[self.offsets]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = self.offsets * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

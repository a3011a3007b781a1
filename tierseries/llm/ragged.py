"""Ragged arrays that store texts or id lists in one flat buffer for vectorised batch processing."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from an array of numeric lists. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def stacked(cls, chunks: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        values = np.concatenate([chunk.values for chunk in chunks])
        return cls.from_lengths(
            values, np.concatenate([chunk.lengths() for chunk in chunks])
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths() > 0
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.bounds[rows]
        lengths = self.bounds[1:][rows] - starts
        return Ragged.from_lengths(self.values[expand_ranges(starts, lengths)], lengths)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], prefix_sums(mask)[self.bounds])

    def regroup(self, row_offsets: np.ndarray) -> "Ragged":
        """Merge each range of rows delimited by ``row_offsets`` into a single row."""
        return Ragged(self.values, self.bounds[row_offsets])

    def parts(self, n_values: int) -> Iterator["Ragged"]:
        """Yield chunks of consecutive whole rows with about ``n_values`` values each."""
        for rows in slice_by_size(self.lengths(), n_values):
            offsets = self.bounds[rows.start : rows.stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of True values, split at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = (
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def dictionary_encode_pieces(
    batches: Iterable[tuple[Ragged, np.ndarray]],
) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode text pieces, returning each text's indices and the dictionary.

    Each batch holds the pieces of several texts and the offsets that delimit each text's pieces.
    """
    chunks, lengths = [], [[]]
    for pieces, text_offsets in batches:
        chunks.append(pieces.to_binary())
        lengths.append(np.diff(text_offsets))
    encoded = pa.chunked_array(chunks, pa.binary()).dictionary_encode().chunks
    indices = np.concatenate(
        [np.empty(0, np.int32), *(chunk.indices for chunk in encoded)]
    )
    pieces = encoded[-1].dictionary if encoded else pa.array([], pa.binary())
    return Ragged.from_lengths(indices, np.concatenate(lengths)), pieces


def prefix_sums(values: Sequence[int]) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    totals[1:] = values
    return np.cumsum(totals, out=totals)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = prefix_sums(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into balanced slices, each exceeding ``limit`` by at most its last row's size."""
    offsets = prefix_sums(sizes)
    n_slices = offsets[-1] // limit + 1
    boundaries = run_bounds(offsets[:-1] * n_slices // (offsets[-1] + 1))
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]

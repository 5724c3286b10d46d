"""Variable-length lists stored in one flat array, for vectorised processing of document batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """A sequence of lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list column, which must not contain nulls."""
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    @classmethod
    def from_owners(
        cls, values: np.ndarray, list_indices: np.ndarray, n_lists: int
    ) -> RaggedArray:
        """Group ``values`` by ``list_indices``, preserving their order within each list."""
        grouped_values = values[np.argsort(list_indices, kind="stable")]
        return cls(
            grouped_values,
            lengths_to_offsets(np.bincount(list_indices, minlength=n_lists)),
        )

    @property
    def n_lists(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(self.n_lists), self.lengths)

    def at(self, index: int) -> np.ndarray:
        """Return the values of the list at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each list with a boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at the given indices."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list as a float, accumulated in element order."""
        return np.bincount(self.owners, self.values, self.n_lists).astype(np.float64)

    def in_order(self) -> RaggedArray:
        """Return a copy with each list sorted."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's sorted distinct values and their counts within that list."""
        sorted_lists = self.in_order()
        is_run_start = mark_run_starts(sorted_lists.values, self.owners)
        return sorted_lists.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow column. Spark has no unsigned types, so uint64 is viewed as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the previous."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start

"""Helpers for processing Arrow list columns as NumPy arrays of flat values and row offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into ``lists.flatten()``, treating null rows as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct column from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flat_map_lookup(lists: pa.ListArray, table: pa.ListArray) -> pa.ListArray:
    """Replace each index in the lists with all the values in that row of ``table``."""
    indices = lists.flatten().to_numpy()
    table_offsets = list_offsets(table)
    lengths = np.diff(table_offsets)[indices]
    values = table.flatten().to_numpy()[ranges(table_offsets[indices], lengths)]
    return list_column(lengths_to_offsets(lengths)[list_offsets(lists)], values)


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode list elements, returning the lists of indices and the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    return list_column(list_offsets(lists), encoded.indices), encoded.dictionary


class MemoizedColumnFunc:
    """A memoized column function whose cache is reset once it exceeds ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 32 << 20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._keys = self._values = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the result for each key, computing only cache misses. Keys must be distinct."""
        if (
            self._keys is None
            or self._keys.nbytes + self._values.nbytes > self._capacity
        ):
            self._keys, self._values = keys, self._compute(keys)
            return self._values
        cache_indices = pc.index_in(keys, self._keys).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = keys.take(misses)
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        return self._values.take(cache_indices)

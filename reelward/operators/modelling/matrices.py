"""NumPy batches of dataset rows, and distributed aggregation over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD

Total = TypeVar("Total")

# The feature map ``x`` is passed to tasks as parallel arrays of keys and values.
ENTRY_EXPRS = ("map_keys(x) AS positions", "map_values(x) AS amounts")
_FAN_IN = 8
# Looking up one flag copies all of the row's flags, so lookups are batched to bound memory use.
_LOOKUP_BATCH_SIZE = 16_384


class FeatureMatrix(NamedTuple):
    """Features for a batch of rows, indexed from 0: numeric columns first, then one-hot flags.

    Attributes:
        numbers: Numeric feature values, with shape ``(n_numeric, n_rows)``.
        flags: Indices of each row's active flags, relative to the first flag and padded with
            ``n_flags``. It is laid out like ``numbers``, so its size is independent of ``n_flags``.
        n_flags: Total number of one-hot flags.
    """

    numbers: np.ndarray
    flags: np.ndarray
    n_flags: int

    @classmethod
    def of(
        cls, batch: pa.Table | pa.RecordBatch, n_numeric: int, n_features: int
    ) -> FeatureMatrix:
        """Build the full feature matrix from the ``ENTRY_EXPRS`` columns of an Arrow batch."""
        lengths = pc.list_value_length(batch["positions"]).to_numpy()
        row_indices = np.repeat(np.arange(batch.num_rows), lengths)
        column_indices = pc.list_flatten(batch["positions"]).to_numpy()
        is_flag = column_indices >= n_numeric
        numeric_values = np.zeros((n_numeric, batch.num_rows))
        values = pc.list_flatten(batch["amounts"]).to_numpy()
        numeric_values[column_indices[~is_flag], row_indices[~is_flag]] = values[
            ~is_flag
        ]
        row_indices = row_indices[is_flag]
        n_flags = n_features - n_numeric
        slots = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
        flags = np.full((slots.max(initial=-1) + 1, batch.num_rows), n_flags, np.int32)
        flags[slots, row_indices] = column_indices[is_flag] - n_numeric
        return cls(numeric_values, flags, n_flags)

    def narrowed(self, column_indices: Sequence[int]) -> FeatureMatrix:
        """Select columns by index. The indices must be in ascending order."""
        column_indices = np.asarray(column_indices, np.intp)
        numeric_columns, flag_columns = np.split(
            column_indices, [np.searchsorted(column_indices, len(self.numbers))]
        )
        index_map = np.full(self.n_flags + 1, len(flag_columns), np.int32)
        index_map[flag_columns - len(self.numbers)] = np.arange(len(flag_columns))
        flags = np.sort(index_map[self.flags], axis=0)
        return FeatureMatrix(
            self.numbers[numeric_columns],
            flags[(flags < len(flag_columns)).any(axis=1)],
            len(flag_columns),
        )

    def entries(self) -> dict[str, pa.ListArray]:
        """Convert to the ``ENTRY_EXPRS`` format, using the column indices as ``positions``."""
        n_numeric = len(self.numbers)
        column_indices = np.vstack(
            [np.indices(self.numbers.shape)[0], n_numeric + self.flags]
        ).T
        values = np.vstack([self.numbers, np.ones(self.flags.shape)]).T
        is_set = column_indices < n_numeric + self.n_flags
        offsets = pa.array(np.append(0, np.cumsum(is_set.sum(axis=1))), pa.int32())
        return {
            "positions": pa.ListArray.from_arrays(
                offsets, column_indices[is_set].astype(np.int32)
            ),
            "amounts": pa.ListArray.from_arrays(offsets, values[is_set]),
        }

    def take(self, row_indices: np.ndarray) -> FeatureMatrix:
        """Select rows by index."""
        return FeatureMatrix(
            _take_rows(self.numbers, row_indices),
            _take_rows(self.flags, row_indices),
            self.n_flags,
        )

    def with_flags_by_row(self) -> FeatureMatrix:
        """Return the matrix with flags downcast and contiguous per row, for repeated lookups."""
        dtype = np.min_scalar_type(-self.n_flags - 1)
        return self._replace(flags=self.flags.astype(dtype, order="F", copy=False))

    def values(self, row_indices: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
        """Return the value at each (row, column) index pair."""
        values = np.zeros(len(row_indices))
        n_numeric = len(self.numbers)
        numeric_pairs = np.flatnonzero(column_indices < n_numeric)
        values[numeric_pairs] = self.numbers[
            column_indices[numeric_pairs], row_indices[numeric_pairs]
        ]
        flag_pairs = np.flatnonzero(column_indices >= n_numeric)
        values[flag_pairs] = self.has_flags(
            row_indices[flag_pairs], column_indices[flag_pairs] - n_numeric
        )
        return values

    def has_flags(self, row_indices: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """Return whether the flag is set for each (row, flag) index pair."""
        is_set = np.zeros(len(row_indices), bool)
        flags = flags.astype(self.flags.dtype)
        for start in range(0, len(row_indices), _LOOKUP_BATCH_SIZE):
            chunk = slice(start, start + _LOOKUP_BATCH_SIZE)
            if np.isfortran(self.flags):
                matches = np.flatnonzero(
                    self.flags.T.take(row_indices[chunk], axis=0) == flags[chunk, None]
                )
                is_set[start + matches // len(self.flags)] = True
            else:
                is_set[chunk] = (
                    self.flags.take(row_indices[chunk], axis=1) == flags[chunk]
                ).any(axis=0)
        return is_set


class Batch(NamedTuple):
    """A size-limited batch of dataset rows."""

    ids: np.ndarray
    folds: np.ndarray
    y: np.ndarray
    x: FeatureMatrix

    @classmethod
    def of(cls, arrays: tuple) -> Batch:
        """Build a batch from an element of ``Dataset.arrays``."""
        *fields, x = arrays
        return cls(*fields, FeatureMatrix(*x))

    def training(self, held_out: int | None, features: Sequence[int]) -> Batch:
        """Return the rows outside the held-out fold, restricted to the given features."""
        return self._part(np.flatnonzero(self.folds != held_out), features)

    def held_out(self, fold: int | None, features: Sequence[int]) -> Batch:
        """Return the rows in the held-out fold, restricted to the given features."""
        return self._part(np.flatnonzero(self.folds == fold), features)

    def _part(self, row_indices: np.ndarray, features: Sequence[int]) -> Batch:
        x = self.x.take(row_indices).narrowed(features)
        return Batch(
            self.ids[row_indices], self.folds[row_indices], self.y[row_indices], x
        )


def quantize_to_grid(values: np.ndarray, step: float) -> np.ndarray:
    """Round to multiples of a power-of-two ``step``, so sums are exact and order-independent."""
    return np.rint(values / step) * step


def tree_aggregate(
    batches: RDD,
    summarize: Callable[..., list[Total]],
    merge: Callable[[Total, Total], Total],
) -> list[Total]:
    """Compute partial aggregates per batch, then merge them element-wise with a tree reduce."""
    depth = max(math.ceil(math.log(batches.getNumPartitions(), _FAN_IN)), 1)
    return batches.map(summarize).treeReduce(
        lambda left, right: list(map(merge, left, right)), depth
    )


def _take_rows(array: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Select dataset rows (axis 1) in C order. Random access is much faster on F-order input."""
    return (
        array.T.take(row_indices, axis=0).T.copy()
        if np.isfortran(array)
        else array.take(row_indices, axis=1)
    )

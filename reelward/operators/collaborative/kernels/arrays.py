"""In-memory join, group-by and ranking helpers for a block. Rows are identified by index."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelward.functions.numbers import SCORE_SCALE


def flatten_field(lists: pa.Table, field: str) -> np.ndarray:
    """Flatten a list column into a single array. Nulls become NaN."""
    return pc.list_flatten(lists[field]).to_numpy()


def join_entries(
    reads: pa.Table, lists: pa.Table, key: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join each read to the entries of its list, returning read and entry indices."""
    list_field = next(
        field.name for field in lists.schema if pa.types.is_nested(field.type)
    )
    list_idx = pc.index_in(reads[key], lists[key]).fill_null(-1).to_numpy()
    return join_sorted(list_idx, pc.list_parent_indices(lists[list_field]).to_numpy())


def join_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner join ``keys`` to ``sorted_keys``, returning the matching indices into each."""
    starts = np.searchsorted(sorted_keys, keys)
    lengths = np.searchsorted(sorted_keys, keys, side="right") - starts
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.repeat(np.arange(len(keys)), lengths), np.arange(len(offsets)) + offsets


def factorize(ids: np.ndarray) -> np.ndarray:
    """Encode ids as zero-based codes in order of first appearance, so two fit into one key."""
    return pc.dictionary_encode(ids).indices.to_numpy().astype(np.int64)


def group_by(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group id, numbered in key order, and one row index per group."""
    n_bits = len(keys).bit_length()
    if np.abs(keys).max(initial=0) >> (63 - n_bits):
        order = np.argsort(keys)
    else:
        # Sorting keys with the row index in their low bits is several times faster than argsort.
        order = np.sort(keys << n_bits | np.arange(len(keys))) & ((1 << n_bits) - 1)
    is_first = np.diff(keys[order], prepend=keys[order[:1]] - 1) != 0
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    return group_ids, order[is_first]


def union(tables: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the rows of several tables, each given as a sequence of columns."""
    return [np.concatenate(column) for column in zip(*tables, strict=True)]


def descending_score_key(scores: np.ndarray) -> np.ndarray:
    """Return a descending sort key that compares scores to 9 decimal places."""
    return -np.rint(scores * SCORE_SCALE)


def rank_in_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal, non-negative keys."""
    index = np.arange(len(sorted_keys))
    return index - np.maximum.accumulate(
        index * (np.diff(sorted_keys, prepend=-1) != 0)
    )


def top_k_mask(
    group_ids: np.ndarray, sort_keys: Sequence[np.ndarray], k: int | np.ndarray
) -> np.ndarray:
    """Return a mask of the first ``k`` rows per group. A NaN ``k`` means no limit."""
    rows_to_rank = np.flatnonzero(np.bincount(group_ids)[group_ids] > k)
    ranked = rows_to_rank[
        np.lexsort([keys[rows_to_rank] for keys in (*reversed(sort_keys), group_ids)])
    ]
    mask = np.ones(len(group_ids), bool)
    mask[ranked] = (
        rank_in_runs(group_ids[ranked]) < np.broadcast_to(k, group_ids.shape)[ranked]
    )
    return mask

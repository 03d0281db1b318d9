"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Each active position starts a token. Its leaf packs the rank of merging that token with the next
into the high bits and the position into the low bits, so the minimum at the root is the leftmost
lowest-rank pair. A merge updates three leaves: those of the pair's left and right tokens and of the
preceding token. A piece of ``n`` bytes therefore takes ``O(n log n)`` steps in the worst case.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from reelward.llm.arrays import lengths_to_offsets, list_column

# Leaves are encoded as ``rank << _POSITION_BITS | position``. A token's rank is also its ID.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << _POSITION_BITS
_NO_TOKEN = -1
# Vectorization pays off from about this many similar-sized pieces. Batches are sized in leaves.
_MIN_VECTORIZED_PIECES = 16
_LEAVES_PER_BATCH = 1 << 17


class BpeMerger:
    """Encodes text pieces as token IDs using a token-to-rank mapping."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token IDs. A piece in the vocabulary maps directly to its ID."""
        pieces = pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
        depths = np.array(
            [
                0 if piece in self._ranks else len(piece).bit_length()
                for piece in pieces
            ],
            np.int64,
        )
        parts = [pa.array([], pa.list_(pa.int32()))]
        for depth in np.unique(depths).tolist():
            group = pieces[depths == depth]
            batch_size = _LEAVES_PER_BATCH >> depth
            if depth and min(len(group), batch_size) >= _MIN_VECTORIZED_PIECES:
                batches = np.split(group, range(batch_size, len(group), batch_size))
                parts += [self.merge_together(batch, 1 << depth) for batch in batches]
            else:
                parts.append(pa.array(map(self.merge_one, group), pa.list_(pa.int32())))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(depths, kind="stable"))
        )

    def merge_one(self, piece: bytes) -> list[int]:
        """Return the token IDs of a single piece."""
        ranks, end = self._ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        width = 1 << end.bit_length()
        tree = [_NO_PAIR] * (2 * width)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def compute_leaf(pos: int) -> int:
            if next_pos[pos] == end:
                return _NO_PAIR
            return (
                ranks.get(piece[pos : next_pos[next_pos[pos]]], _NO_RANK)
                << _POSITION_BITS
                | pos
            )

        def update(pos: int, value: int) -> None:
            node = width + pos
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        tree[width : width + end] = map(compute_leaf, range(end))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_PAIR:
            pos = tree[1] & _POSITION_MASK
            right_pos = next_pos[pos]
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            update(right_pos, _NO_PAIR)
            if pos:
                update(prev_pos[pos], compute_leaf(prev_pos[pos]))
            update(pos, compute_leaf(pos))

        token_ids, pos = [], 0
        while pos < end:
            token_ids.append(ranks[piece[pos : next_pos[pos]]])
            pos = next_pos[pos]
        return token_ids

    def merge_together(self, pieces: np.ndarray, width: int) -> pa.ListArray:
        """Return the token IDs of a batch, applying one merge per piece in each vectorized step.

        All pieces must be shorter than ``width``, which must be a power of two.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        is_byte = (np.arange(width) < lengths[:, None]).ravel()
        # Store all pieces in one flat array, separated by their trailing padding.
        tokens = np.full(len(is_byte), _NO_TOKEN)
        tokens[is_byte] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                tokens[pos] << _POSITION_BITS | tokens[next_pos[pos]]
            )
            return self._pair_ranks[pair_indices] << _POSITION_BITS | pos

        # Build all segment trees bottom-up, ending with one root per piece.
        levels = [np.full(len(tokens), _NO_PAIR)]
        levels[0][is_byte] = compute_leaves(np.flatnonzero(is_byte))
        while len(levels[-1]) > len(pieces):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))

        while len(best_pairs := levels[-1][levels[-1] < _NO_PAIR]):
            pos = best_pairs & _POSITION_MASK
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = best_pairs >> _POSITION_BITS, _NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            new_pair_pos = np.append(pos, prev_pos[pos[pos % width > 0]])
            levels[0][new_pair_pos], levels[0][right_pos] = (
                compute_leaves(new_pair_pos),
                _NO_PAIR,
            )
            nodes = np.append(new_pair_pos, right_pos)
            for child_level, parent_level in zip(levels, levels[1:]):
                parent_level[nodes >> 1] = np.minimum(
                    child_level[nodes], child_level[nodes ^ 1]
                )
                nodes >>= 1

        is_active = tokens != _NO_TOKEN
        n_tokens = is_active.reshape(-1, width).sum(axis=1)
        return list_column(
            lengths_to_offsets(n_tokens), tokens[is_active].astype(np.int32)
        )

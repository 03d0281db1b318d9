"""Vectorized word splitting and shingle hashing that avoids a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from reelward.llm.arrays import lengths_to_offsets, list_column, ranges

# Mask of word bytes: all but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class WordSpans:
    """UTF-8 byte offsets of the words in a batch of texts.

    Words are indexed across the whole batch. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t``
    spans words ``bounds[t]:bounds[t + 1]`` and bytes ``byte_bounds[t]:byte_bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE) -> None:
        texts = texts.cast(pa.binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        self.byte_bounds = offsets.astype(np.int64) - offsets[0]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]

        # Insert a separator before each text and after the last, so words cannot span texts.
        separators = self.byte_bounds + np.arange(len(offsets))
        in_word = np.insert(word_byte_mask.take(self.data), self.byte_bounds, False)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.bounds = np.searchsorted(edges[0::2], separators)
        self.counts = np.diff(self.bounds)
        separator_shift = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = edges[0::2] - separator_shift
        self.ends = edges[1::2] - separator_shift

    def strings(self) -> pa.ListArray:
        """Return each text's words as a list of strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return list_column(
            self.bounds, words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(GOLDEN)
        hashes = mix_bits(
            hashes
            ^ (u64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix_bits(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the hash of each ``width``-word shingle, keeping duplicates.

        A shorter text yields one shingle of all its words, and a text with no words yields none.
        """
        n_shingles = np.maximum(self.counts - width + 1, self.counts > 0)
        widths = np.repeat(np.minimum(self.counts, width), n_shingles)
        hashes = rolling_hashes(
            self.hashes(), ranges(self.bounds[:-1], n_shingles), widths
        )
        return lengths_to_offsets(n_shingles), hashes


def rolling_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = GOLDEN,
) -> np.ndarray:
    """Return signed 64-bit hashes of the ``width``-word windows at ``starts``, in O(1) each."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=prefix_sums[1:])
    inv_powers = _powers(pow(base, -1, 1 << 64), len(word_hashes))[starts]
    return mix_bits(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inv_powers
    ).view(np.int64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_2)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

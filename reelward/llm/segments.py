"""Toxic passage detection using maximal scoring segments over per-word log-odds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelward.llm.arrays import list_column, struct_column
from reelward.llm.words import WordSpans

PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, log_e_value: double>>"
)

_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
# Truncating words to a prefix is a language-independent approximation of stemming.
_STEM_CHARS = 5


def split_lowercase_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words, preserving character offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return WordSpans(normalized, _WORD_BYTES)


def stem_words(words: pa.Array) -> pa.Array:
    """Return each word's prefix stem, shared by inflections and compounds, or null if too short."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_CHARS), "-", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), _STEM_CHARS), stems, None)


def has_stem_among(terms: pa.Array) -> np.ndarray:
    """Given distinct words and stems, return a mask of the words whose stem is also present."""
    stem_idx = _lookup_term_indices(stem_words(terms), terms)
    return (stem_idx >= 0) & (stem_idx != np.arange(len(terms)))


@dataclass(frozen=True)
class Lexicon:
    """Marker ``words`` with their positive ``log_odds``, and their ``rate`` in toxic text.

    A marker may be a stem, such as ``idiot-``, which matches any word with that prefix that is not
    itself a marker. Non-marker words are less frequent in toxic text by the markers' share, so
    their log-odds are ``-rate``.
    """

    words: pa.Array
    log_odds: np.ndarray
    rate: float

    def passages(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's maximal scoring segments with an E-value below 1.

        The E-value is the expected number of such segments in clean text of the same length.
        """
        words = split_lowercase_words(texts)
        marker_idx = self._markers(words.strings().flatten())
        hits = np.flatnonzero(marker_idx >= 0)
        gains = self.log_odds[marker_idx[hits]].tolist()
        losses = (-self.rate * (np.diff(hits, prepend=-1) - 1)).tolist()

        segments, scores, offsets = [], [], [0]
        hit_ranges = pairwise(np.searchsorted(hits, words.bounds).tolist())
        for (start, end), n_words in zip(hit_ranges, words.counts.tolist()):
            for first, last, total in find_maximal_segments(
                gains[start:end], losses[start + 1 : end]
            ):
                if (log_e_value := math.log(self.rate * n_words) - total) < 0:
                    segments.append((start + first, start + last))
                    scores.append((total, log_e_value))
            offsets.append(len(segments))
        first_words, last_words = hits[np.array(segments, np.int64).reshape(-1, 2).T]
        totals, log_e_values = np.array(scores, np.float64).reshape(-1, 2).T.copy()

        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_starts = np.repeat(words.byte_bounds[:-1], np.diff(offsets))
        byte_offsets = [text_starts, words.starts[first_words], words.ends[last_words]]
        origins, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        passages = struct_column(
            start=starts - origins,
            end=ends - origins,
            log_odds=totals,
            log_e_value=log_e_values,
        )
        return list_column(np.array(offsets), passages)

    def _markers(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, falling back to its stem's index and then to -1."""
        encoded = words.dictionary_encode()
        word_idx = _lookup_term_indices(encoded.dictionary, self.words)
        stem_idx = _lookup_term_indices(stem_words(encoded.dictionary), self.words)
        return np.where(word_idx >= 0, word_idx, stem_idx)[encoded.indices.to_numpy()]


def find_maximal_segments(
    gains: Sequence[float], losses: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa 1999).

    The sequence is given as its positive ``gains`` and the non-positive ``losses`` between them.
    Returns ``(first, last, score)`` tuples, with inclusive indices into ``gains``.
    """
    # Each entry holds a segment's first and last gain index, the cumulative score before and after
    # it, and the index of the nearest earlier segment that starts at a lower cumulative score.
    segments: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for last, (loss, gain) in enumerate(zip([0.0, *losses], gains)):
        first, low, total = last, total + loss, total + loss + gain
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= low:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= total:
                break
            first, _, low, _, back_pointer = segments[prev_idx]
            del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((first, last, low, total, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def _lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()

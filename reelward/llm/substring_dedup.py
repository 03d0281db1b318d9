"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every
residue. For any two positions, some shift smaller than the period moves both onto the cover. It is
therefore enough to hash short word n-grams (anchors) at cover positions only: two copies of a
window always contain an anchor at the same offset (Burkhardt and Kaerkkaeinen 2003). With the
default of 6 residues modulo 31, about 80% of positions are never hashed or shuffled.

Each anchor shared by several documents is then extended to every full window that contains it.
Windows are grouped by a 96-bit fingerprint rather than compared pairwise, so the cost of a passage
is linear in its number of copies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.llm.arrays import (
    lengths_to_offsets,
    list_column,
    ranges,
    list_offsets,
    offsets_to_row_indices,
    row_sums,
    struct_column,
)
from reelward.llm.batches import (
    apply_arrow_udf,
    unique_column_name,
    sanitize_text,
    expand_struct,
)
from reelward.llm.words import WordSpans, rolling_hashes
from reelward.sources.workspace import ScratchSpace

_TEXT_KEYS = ["doc_id", "version"]
_ANCHORS_SCHEMA = "array<struct<position: int, anchor: long>>"
_WINDOWS_SCHEMA = "array<struct<position: int, high: long, low: int>>"
_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,"
    " kept_text string"
)
# Hash base for the fingerprint's extra bits. Any odd multiplier other than the default works.
_SECOND_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class AnchorConfig:
    """Window size in words and the difference cover that determines anchor positions."""

    window_words: int = 50
    period: int = 31
    cover: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period:
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )
        if self.period > self.window_words:
            raise ValueError("the period must not be longer than the window")

    @property
    def anchor_words(self) -> int:
        """Maximum anchor length that fits in a window after the largest shift onto the cover."""
        return self.window_words - self.period + 1

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return each text's anchor positions and hashes. Texts shorter than a window have none."""
        words = WordSpans(texts)
        in_cover = np.isin(np.arange(self.period), np.mod(self.cover, self.period))
        n_starts = (words.counts - self.anchor_words + 1) * (
            words.counts >= self.window_words
        )
        positions = ranges(np.zeros_like(n_starts), n_starts).astype(np.int32)
        is_anchor = in_cover[positions % self.period]
        starts = ranges(words.bounds[:-1], n_starts)[is_anchor]
        hashes = rolling_hashes(words.hashes(), starts, self.anchor_words)
        anchors = struct_column(position=positions[is_anchor], anchor=hashes)
        return list_column(np.searchsorted(starts, words.bounds), anchors)

    def extensions(self, texts: pa.Array, anchor_positions: pa.Array) -> pa.Array:
        """Return the position and fingerprint of each window containing any given anchor."""
        words = WordSpans(texts)
        row_idx = offsets_to_row_indices(list_offsets(anchor_positions))
        anchors = words.bounds[row_idx] + anchor_positions.flatten().to_numpy()
        min_starts = np.maximum(anchors - self.period + 1, words.bounds[row_idx])
        max_starts = np.minimum(anchors, words.bounds[row_idx + 1] - self.window_words)
        range_starts, range_ends = _merge_intervals(min_starts, max_starts + 1)
        starts = ranges(range_starts, range_ends - range_starts)
        offsets = np.searchsorted(starts, words.bounds)
        hashes = words.hashes()
        windows = struct_column(
            position=(starts - words.bounds[offsets_to_row_indices(offsets)]).astype(
                np.int32
            ),
            high=rolling_hashes(hashes, starts, self.window_words),
            low=rolling_hashes(
                hashes, starts, self.window_words, _SECOND_HASH_BASE
            ).astype(np.int32),
        )
        return list_column(offsets, windows)

    def cut(
        self, texts: pa.Array, window_positions: pa.Array, is_copy: pa.Array
    ) -> pa.Array:
        """Remove the given windows (all windows if ``is_copy``) and their trailing whitespace."""
        words = WordSpans(texts)
        # Leave a one-position gap between texts so that their spans are never merged.
        text_starts = words.bounds + np.arange(len(words.bounds))
        windows = text_starts[offsets_to_row_indices(list_offsets(window_positions))]
        windows += window_positions.flatten().to_numpy()
        is_copy = is_copy.fill_null(False).to_numpy(zero_copy_only=False)
        copy_idx = np.flatnonzero(is_copy & (words.counts >= self.window_words))
        starts, ends = _merge_intervals(
            np.append(windows, text_starts[copy_idx]),
            np.append(
                windows + self.window_words,
                text_starts[copy_idx] + words.counts[copy_idx],
            ),
        )
        offsets = np.searchsorted(starts, text_starts)
        row_idx = offsets_to_row_indices(offsets)

        byte_starts = words.starts[starts - row_idx]
        next_word_starts = np.append(words.starts, len(words.data))[ends - row_idx]
        n_bytes = (
            np.minimum(next_word_starts, words.byte_bounds[row_idx + 1]) - byte_starts
        )
        output_bytes = np.delete(words.data, ranges(byte_starts, n_bytes))
        output_offsets = (
            words.byte_bounds - lengths_to_offsets(n_bytes)[offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(output_bytes)]
        spans = struct_column(
            start=starts - text_starts[row_idx], end=ends - text_starts[row_idx]
        )
        return struct_column(
            n_words=words.counts,
            n_removed=row_sums(offsets, ends - starts),
            removed_spans=list_column(offsets, spans),
            kept_text=pa.Array.from_buffers(pa.string(), len(texts), buffers),
        )


def remove_repeated_passages(
    documents: DataFrame, config: AnchorConfig = AnchorConfig()
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, end exclusive)
    and ``kept_text``, replacing any columns with those names. Words are split on ASCII whitespace
    and compared without normalization. Windows are matched against the original input, so the
    first occurrence of a passage is kept, as are repeats within one document. Whitespace in the
    remaining text is preserved.

    Null text is treated as empty. Rows with a null id are returned but excluded from matching.
    Rows that share an id are all returned and are not deduplicated against each other.
    """
    version_col = unique_column_name(documents, "version")
    repeats_col = unique_column_name(documents, "repeats")
    repeats = _find_repeats(documents, config).toDF("doc_id", version_col, repeats_col)
    with_repeats = (
        documents.withColumn(version_col, F.xxhash64(sanitize_text()))
        .join(repeats.hint("shuffle_hash"), ["doc_id", version_col], "left")
        .drop(version_col)
    )
    removal_expr = apply_arrow_udf(
        config.cut,
        _REMOVAL_SCHEMA,
        sanitize_text(),
        f"{repeats_col}.positions",
        f"{repeats_col}.is_copy",
    )
    return expand_struct(with_repeats, removal_expr).drop(repeats_col)


def _find_repeats(documents: DataFrame, config: AnchorConfig) -> DataFrame:
    """Find texts that are exact duplicates (``is_copy``) or have duplicate windows (``positions``).

    Texts are keyed by ``doc_id`` and ``version``, a content hash that distinguishes texts with the
    same id. Exact duplicates account for most repeated words and skip the window search.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("version"),
        sanitize_text().alias("text"),
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        text_hashes = scratch.hold(
            texts.select(*_TEXT_KEYS, F.hash("text").alias("check"))
        )
        exact_duplicates = scratch.hold(
            _filter_later_occurrences(text_hashes, ["version", "check"], scratch)
            .select(_TEXT_KEYS)
            .distinct()
        )

        hashes_expr = apply_arrow_udf(config.anchors, _ANCHORS_SCHEMA, "text").alias(
            "found"
        )
        anchors = texts.select(*_TEXT_KEYS, hashes_expr).select(
            *_TEXT_KEYS, F.inline("found")
        )
        is_shared = F.expr("min(version) < max(version) AS is_shared")
        shared_anchors = scratch.hold(
            anchors.groupBy("anchor").agg(is_shared).filter("is_shared")
        )
        seeds = _collect_positions(
            anchors.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        )
        seeds = scratch.hold(seeds.join(exact_duplicates, _TEXT_KEYS, "left_anti"))

        hashes_expr = apply_arrow_udf(
            config.extensions, _WINDOWS_SCHEMA, "text", "positions"
        ).alias("found")
        extended = texts.join(seeds.hint("shuffle_hash"), _TEXT_KEYS).select(
            *_TEXT_KEYS, hashes_expr
        )
        windows = scratch.hold(extended).select(*_TEXT_KEYS, F.inline("found"))
        passages = _collect_positions(
            _filter_later_occurrences(windows, ["high", "low"], scratch)
        )
        all_repeats = passages.unionByName(exact_duplicates, allowMissingColumns=True)
        repeats_expr = "struct(positions, positions IS NULL AS is_copy) AS repeats"
        return scratch.result(all_repeats.selectExpr(*_TEXT_KEYS, repeats_expr))


def _filter_later_occurrences(
    occurrences: DataFrame, hash_cols: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the rows whose hashes also occur in a document with a smaller id."""
    first_occurrences = scratch.hold(
        occurrences.groupBy(hash_cols)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    return occurrences.join(first_occurrences.hint("shuffle_hash"), hash_cols).filter(
        "doc_id > first"
    )


def _collect_positions(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(_TEXT_KEYS).agg(
        F.collect_list("position").alias("positions")
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``[start, end)`` intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]

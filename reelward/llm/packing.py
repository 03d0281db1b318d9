"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006).

Let ``n[g]`` be the number of open sequences with a gap (remaining capacity) of ``g`` tokens. Each
piece is placed to minimize the sum of all ``n[g] ** 2``. This keeps gaps of every size available,
so later pieces often fit exactly. Gaps too small to be useful are excluded from the sum, since the
algorithm would otherwise penalize near-exact fits. Only documents longer than a sequence are split
(Ding et al. 2024).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelward.llm.arrays import lengths_to_offsets, list_column, ranges, list_offsets
from reelward.llm.batches import (
    apply_arrow_udf_with_setup,
    unique_column_name,
    sanitize_text,
)
from reelward.llm.word_tokens import SLICE_BYTES, encoder, read_tokenizer_definition
from reelward.sources.workspace import materialize

SEQUENCE_LENGTH = 2_048
# Gaps up to this fraction of the capacity are excluded from the sum, but can still be filled.
_DEAD_END_SHARE = 1 / 256
_NO_FIT_COST = np.iinfo(np.int64).max


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` IDs.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 values). A null or empty text yields one piece containing only
    the EOS token. Each row is chunked independently, even if its ID is null or duplicated.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def build_chunker() -> Callable[[pa.Array], pa.Array]:
        encode = encoder(tokenizer_broadcast.value)
        return lambda texts: _chunk_token_ids(encode(texts), capacity, eos_id)

    pieces_col = apply_arrow_udf_with_setup(
        build_chunker, "array<binary>", sanitize_text(), slice_bytes=SLICE_BYTES
    )
    return (
        documents.select("doc_id", pieces_col.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"bigint(piece) * {capacity} AS start",
            "octet_length(ids) div 4 AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Pieces are
    hash-partitioned into shards of about ``shard_pieces`` rows, so shards have similar
    distributions regardless of the sources or duplicates in the corpus. Each shard is packed
    independently, and the result does not depend on row order.

    Other columns are preserved. Duplicate rows are each packed. A length that is null or outside
    the range 1 to ``capacity`` raises an error.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    shard_col = unique_column_name(pieces, "shard")

    def pack_shard(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        local_ids, offsets = place_by_sum_of_squares(
            table["length"].to_numpy(), capacity
        )
        sequence_ids = local_ids * n_shards + table[shard_col][0].as_py()
        packed = table.drop_columns(shard_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    output_schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return (
        pieces.withColumn(
            shard_col, F.pmod(F.xxhash64("doc_id", "piece", "length"), n_shards)
        )
        .groupBy(shard_col)
        .applyInArrow(lambda table: pack_shard(table), output_schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset in input order, breaking ties by tightest fit.

    The standard algorithm assumes an unbounded stream, so it keeps opening extra sequences until
    the input ends. Here the total length is known: once the minimum number of sequences has been
    opened, another is opened only when a piece fits in none of them.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every piece must have from 1 to {capacity} ids")
    min_sequences = math.ceil(lengths.sum() / capacity)
    n_opened = 0
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        gap = _find_best_gap(gap_counts, length, n_opened < min_sequences)
        if gap == capacity:
            sequence_id, n_opened = n_opened, n_opened + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _find_best_gap(gap_counts: np.ndarray, length: int, allow_eager_open: bool) -> int:
    """Return the gap that minimizes the sum of squares, or the capacity to open a new sequence."""
    capacity = len(gap_counts) - 1
    if length == capacity:
        return capacity
    # Change in the sum of squares from adding or removing one sequence at each gap size.
    add_costs = 1 + 2 * gap_counts
    remove_costs = 1 - 2 * gap_counts
    ignored_gaps = slice(int(capacity * _DEAD_END_SHARE) + 1)
    add_costs[ignored_gaps] = remove_costs[ignored_gaps] = 0
    costs = remove_costs[length:capacity] + add_costs[: capacity - length]
    costs[gap_counts[length:capacity] == 0] = _NO_FIT_COST
    remaining_gap = int(costs.argmin())
    new_sequence_cost = (
        add_costs[capacity - length] if allow_eager_open else _NO_FIT_COST - 1
    )
    return (
        length + remaining_gap
        if costs[remaining_gap] <= new_sequence_cost
        else capacity
    )


def _chunk_token_ids(
    token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.ListArray:
    doc_offsets = list_offsets(token_ids)
    ids_with_eos = np.insert(
        token_ids.flatten().to_numpy(), doc_offsets[1:], eos_id
    ).astype("<u4")
    n_pieces = np.diff(doc_offsets) // capacity + 1
    starts = np.repeat(doc_offsets[:-1] + np.arange(len(token_ids)), n_pieces)
    starts += capacity * ranges(np.zeros_like(n_pieces), n_pieces)
    byte_offsets = pa.array(4 * np.append(starts, len(ids_with_eos)), pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids_with_eos)]
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return list_column(lengths_to_offsets(n_pieces), pieces)

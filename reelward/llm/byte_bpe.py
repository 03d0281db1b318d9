"""Byte-level BPE encoding and decoding from a rank file, matching ``tiktoken`` output.

Each task merges each distinct pre-token once, using the segment tree in ``merge_tree``. Only the
vocabulary is broadcast, and there is no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.llm.arrays import (
    MemoizedColumnFunc,
    list_column,
    dictionary_encode_lists,
    list_offsets,
    struct_column,
    flat_map_lookup,
)
from reelward.llm.batches import (
    ColumnFunc,
    apply_arrow_udf,
    apply_arrow_udf_with_setup,
    broadcast_model,
    sanitize_text,
    expand_struct,
)
from reelward.llm.merge_tree import BpeMerger

# Standard pre-tokenization pattern for byte-level BPE: contractions, then letters, digits or
# symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, replacing any column of that name.

    Each match of ``pattern``, which must have no capturing groups, is encoded separately. There
    are no special tokens, and null text is treated as empty. Rows are encoded independently,
    regardless of their other columns.
    """
    setup = _make_encoder_factory(documents.sparkSession, ranks_path, pattern)
    return documents.withColumn(
        "ids", apply_arrow_udf_with_setup(setup, "array<int>", sanitize_text())
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The output is binary because a token sequence may end mid-character. It is null if ``ids`` is
    null or contains a null or out-of-vocabulary ID.
    """
    decode = _make_decoder(encoded.sparkSession, ranks_path)
    ids = F.col("ids").cast("array<int>")
    return encoded.withColumn("decoded", apply_arrow_udf(decode, "binary", ids))


def encode_and_decode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Like ``encode_texts`` followed by ``decode_ids``, but in one Python worker per task."""
    encoder_factory = _make_encoder_factory(documents.sparkSession, ranks_path, pattern)
    decode = _make_decoder(documents.sparkSession, ranks_path)

    def setup() -> ColumnFunc:
        encode = encoder_factory()
        return lambda texts: struct_column(
            ids=(ids := encode(texts)), decoded=decode(ids)
        )

    round_trip = apply_arrow_udf_with_setup(
        setup, "ids array<int>, decoded binary", sanitize_text()
    )
    return expand_struct(documents, round_trip)


def _make_encoder_factory(
    spark: SparkSession, ranks_path: str, pattern: str
) -> Callable[[], ColumnFunc]:
    load_merger = broadcast_model(spark, BpeMerger(read_ranks(ranks_path)))

    def setup() -> ColumnFunc:
        split = regex.compile(pattern).findall
        merge = MemoizedColumnFunc(load_merger())

        def encode(texts: pa.Array) -> pa.Array:
            matches = pa.array(
                [split(text) for text in texts.to_pylist()], pa.list_(pa.string())
            )
            indices, pretokens = dictionary_encode_lists(matches)
            return flat_map_lookup(indices, merge(pretokens))

        return encode

    return setup


def _make_decoder(spark: SparkSession, ranks_path: str) -> ColumnFunc:
    token_by_rank = {rank: token for token, rank in read_ranks(ranks_path).items()}
    vocab = pa.array(map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary())
    tokens = spark.sparkContext.broadcast(vocab)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens.value)))
        token_lists = list_column(
            list_offsets(id_lists), tokens.value.take(pc.if_else(in_vocab, ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    return decode

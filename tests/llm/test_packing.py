"""Tests for sequence packing: the placement heuristic and lossless document reconstruction."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelward.llm import queries
from reelward.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    place_by_sum_of_squares,
)
from reelward.llm.word_tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    read_sample,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_packed_pieces_match_reference_tokens_with_near_optimal_sequence_count(
    spark, medium_dir, path
):
    sample = read_sample(medium_dir, "documents").to_pydict()
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, ids in zip(
            sample["doc_id"], reference_token_ids(path, sample["text"])
        )
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        expected
    )
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2048)
    assert count_gapless_sequences(packed_df, 2048) <= min_sequences + 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(sequence_id, length):
        new_gaps = [
            gap - length * (i == sequence_id) for i, gap in enumerate([*gaps, 12])
        ]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 12)

    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(np.array(lengths), 12)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        if not candidates or len(gaps) < math.ceil(sum(lengths) / 12):
            candidates.append(len(gaps))
        assert sequence_id in candidates
        assert placement_cost(sequence_id, length) == min(
            placement_cost(c, length) for c in candidates
        )
        gaps += [12] * int(sequence_id == len(gaps))
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_multi_shard_packing_round_trips_every_document(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 14,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        *["the same text"] * 50,
    ]
    pieces_df = tokenize_and_chunk(documents(spark, texts), path, capacity=16)
    packed_df = pack_pieces(pieces_df, 16, shard_pieces=60)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 16, shard_pieces=60)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_df, 16)
    restored_ids = defaultdict(list)
    for row in sorted(packed_df.collect()):
        sequence = sequences[row.sequence_id]
        restored_ids[row.doc_id] += list(
            np.frombuffer(sequence.ids, "<u4", row.length, 4 * row.offset)
        )
        assert (row.doc_id, row.length) in zip(sequence.doc_ids, sequence.lengths)
    assert list(restored_ids.values()) == reference_token_ids(path, texts)


def test_handles_edge_case_rows(spark, path):
    edge_case_df = with_extra_columns(
        make_documents_with_ids(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None)]),
        "ids",
        "piece",
    )
    packed_df = pack_pieces(
        with_extra_columns(tokenize_and_chunk(edge_case_df, path), "shard", "offset")
    )
    assert collect_sorted_rows(
        packed_df.select("doc_id", "length", "shard", "sequence_id", "offset")
    ) == [
        (1, 2, "shard", 0, 0),
        (1, 2, "shard", 0, 2),
        (2, 1, "shard", 0, 6),
        (None, 2, "shard", 0, 4),
    ]
    assert queries.build_packing_plan(edge_case_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="from 1 to 4"):
        place_by_sum_of_squares(np.array([5]), 4)

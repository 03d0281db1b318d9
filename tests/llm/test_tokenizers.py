"""Tests for token counting and byte-level BPE against Hugging Face tokenizers and tiktoken."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelward.llm import queries
from reelward.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from reelward.llm.merge_tree import BpeMerger
from reelward.llm.token_counts import count_tokens, find_whole_tokens
from reelward.llm.word_tokens import (
    WordTokenizer,
    encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from reelward.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    read_sample,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows

# Every non-surrogate code point in Unicode planes 0-1, after a letter, punctuation and a space.
ALL_CHARACTERS = [
    " ".join(f"a{c}!{c} {c}" for c in map(chr, range(start, start + 512)))
    for start in range(0, 0x20000, 512)
    if not 0xD800 <= start < 0xE000
]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aÉs't.!<|> \n1́\xa0ß", "'ll", "<|endoftext|>", "the"]
)


@pytest.fixture(scope="module")
def word_path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def word_ids(word_path):
    tokenizer = Tokenizer.from_file(word_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode_words(word_path):
    return encoder(read_tokenizer_definition(word_path))


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def merger(ranks_path):
    return BpeMerger(read_ranks(ranks_path))


def load_reference_byte_encoder(path, pattern=SPLIT_PATTERN):
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def sample_texts(input_dir):
    return collect_sorted_rows(
        read_sample(input_dir, "documents").select(["doc_id", "text"])
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_query_matches_reference_tokenizer(spark, medium_dir, word_ids):
    assert collect_sorted_rows(
        queries.token_counts(spark, medium_dir).drop("n_whole_tokens")
    ) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text in sample_texts(medium_dir)
        for count in [len(word_ids(text))]
    ]


def test_edge_case_token_counts_match_reference_tokenizer(spark, word_path, word_ids):
    texts = [
        "The cat, the zxqvbn.",
        *EDGE_CASE_TEXTS,
        *ALL_CHARACTERS,
        "many words " * 100_000,
    ]
    counts_df = count_tokens(documents(spark, texts), word_path)
    actual = collect_sorted_rows(counts_df.drop("text"))
    assert [row[1] for row in actual] == [len(word_ids(text)) for text in texts]
    assert actual[0][2] == 5


def test_find_whole_tokens_returns_only_single_token_strings(word_path):
    tokenizer = WordTokenizer(read_tokenizer_definition(word_path))
    whole_tokens = find_whole_tokens(tokenizer)
    assert 30_000 < len(whole_tokens) < len(tokenizer.word_ends())
    assert {"the", "<|endoftext|>"} < set(whole_tokens.to_pylist())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS).map("".join) | st.text(), min_size=1, max_size=4
    )
)
def test_word_ids_match_reference_tokenizer(encode_words, word_ids, texts):
    assert encode_words(pa.array(texts)).to_pylist() == list(map(word_ids, texts))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        read_tokenizer_definition(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_round_trip_query_matches_tiktoken(spark, medium_dir, ranks_path):
    reference_encode = load_reference_byte_encoder(ranks_path)
    assert collect_sorted_rows(queries.byte_pair_round_trips(spark, medium_dir)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text in sample_texts(medium_dir)
        for ids in [reference_encode(text)]
    ]


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, name):
    path = resolve_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *ALL_CHARACTERS, "a" * 100_000]
    round_trip_df = decode_ids(encode_texts(documents(spark, texts), path), path)
    reference_encode = load_reference_byte_encoder(path)
    for _, text, ids, decoded in collect_sorted_rows(round_trip_df):
        assert (ids == reference_encode(text), decoded.decode()) == (True, text or "")


def test_single_and_batch_merges_pick_leftmost_lowest_rank_pair(merger, ranks_path):
    rng = random.Random(1)
    encode_unsplit = load_reference_byte_encoder(ranks_path, r"(?s).+")
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 31)))
        for alphabet in ("a", "ab", "the in", "=-", "éü日")
        for _ in range(200)
    ]
    pieces = np.array([text.encode() for text in texts], object)
    expected = list(map(encode_unsplit, texts))
    assert list(map(merger.merge_one, pieces)) == expected
    assert merger.merge_together(pieces, 128).to_pylist() == expected
    assert merger(pa.array(texts)).to_pylist() == expected


def test_handles_edge_case_rows(spark, word_path, ranks_path):
    rows = [(None, "a b"), (1, "a"), (1, "a"), (2, None)]
    edge_case_df = with_extra_columns(
        make_documents_with_ids(spark, rows), "n_tokens", "ids", "decoded", "fields"
    )
    expected = [
        (1, 1, "fields"),
        (1, 1, "fields"),
        (2, 0, "fields"),
        (None, 2, "fields"),
    ]
    for df, n_rows in ((edge_case_df, 4), (edge_case_df.limit(0), 0)):
        counts_df = count_tokens(df, word_path).select("doc_id", "n_tokens", "fields")
        encoded_df = encode_texts(df, ranks_path).selectExpr(
            "doc_id", "size(ids)", "fields"
        )
        assert (
            collect_sorted_rows(counts_df)
            == collect_sorted_rows(encoded_df)
            == expected[:n_rows]
        )


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    id_lists = [None, [None], [64, -1], [50_256], [], [64, 65], [127]]
    decoded_df = decode_ids(
        create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<int>"),
        ranks_path,
    )
    assert [row[1] for row in collect_sorted_rows(decoded_df.drop("ids"))] == [
        *4 * [None],
        b"",
        b"ab",
        b"\xc3",
    ]

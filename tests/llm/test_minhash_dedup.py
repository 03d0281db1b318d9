"""Tests for near-duplicate detection against brute force, and for Hamming index recall."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelward.llm import queries, sql
from reelward.llm.minhash_dedup import (
    SimilarityConfig,
    SignatureConfig,
    cluster_by_hamming_distance,
    find_near_duplicate_documents,
)
from reelward.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    make_random_words,
    read_sample,
    run_duckdb_query,
    make_documents_with_ids,
)
from tests.support import assert_same, collect_sorted_rows


def apply_random_edits(words, n_edits, seed):
    edited, rng = list(words), random.Random(seed)
    for word in make_random_words(("edit", seed), n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def test_document_duplicates_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(
        sql.DOCUMENT_DUPLICATES, documents=read_sample(medium_dir, "documents")
    )
    assert_same(queries.document_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("strip_bytes", [1 << 20, 6_000])
def test_skewed_groups_chains_and_templates_match_brute_force(spark, strip_bytes):
    base_doc, template, long_doc = (
        make_random_words(seed, n) for seed, n in enumerate([150, 100, 700])
    )
    texts = [apply_random_edits(base_doc, 1 + seed % 6, seed) for seed in range(150)]
    texts += [template + make_random_words(("own", n), 8 + n % 30) for n in range(90)]
    texts += [long_doc[start : start + 200] for start in range(0, 500, 20)]
    texts += (
        30 * [base_doc]
        + 2 * EDGE_CASE_TEXTS
        + [" ".join(base_doc).upper(), "one Two", "ONE  two", "one"]
    )
    random.Random(0).shuffle(texts)
    df = documents(spark, texts)
    actual = find_near_duplicate_documents(df, strip_bytes=strip_bytes)
    assert_same(actual, run_duckdb_query(sql.DOCUMENT_DUPLICATES, documents=df))


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    doc_a = make_random_words(1, 104)
    doc_b = make_random_words(2, 104)
    long_doc = make_random_words(3, 200_000)
    texts = [
        doc_a,
        doc_a[:79],
        doc_b,
        doc_b[:78],
        long_doc,
        long_doc[:140_000],
        ["new", *long_doc[9_000:]],
    ]
    actual = collect_sorted_rows(find_near_duplicate_documents(documents(spark, texts)))
    assert [row[1] for row in actual[:4]] == [100, 75, 100, 74]
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 5, 4]


@pytest.mark.parametrize(
    "shape",
    [SignatureConfig(), SignatureConfig(4, 6, 2, 8), SignatureConfig(9, 2, 0, 32)],
)
def test_finds_all_pairs_within_radius_for_worst_case_mismatch_distribution(
    spark, shape
):
    rng, rows = np.random.default_rng(1), []
    for pair in range(40):
        digits = rng.integers(2**shape.digit_bits, size=shape.n_digits)
        chunk_positions = rng.permuted(
            np.arange(shape.n_digits).reshape(shape.n_chunks, -1), axis=1
        )
        perturbed = digits.copy()
        perturbed[
            rng.permutation(chunk_positions).T.ravel()[: shape.radius + pair % 2]
        ] ^= 1
        packed = np.array([digits, perturbed], f"<u{shape.digit_bits // 8}")
        rows += [(2 * pair + side, packed[side].tobytes()) for side in (0, 1)]
    actual = cluster_by_hamming_distance(
        create_small_dataframe(spark, rows, "node long, signature binary"),
        shape,
        10_000,
    )
    assert collect_sorted_rows(actual) == [
        (node, node - node % 4) for node in range(80) if node % 4 < 2
    ]


def test_signature_distances_are_binomial_and_miss_probability_is_bounded():
    config = SignatureConfig()
    word_lists = [make_random_words(seed, 44) for seed in range(1_500)]
    texts = pa.array(
        [" ".join(words[:count]) for words in word_lists for count in (44, 34)]
    )
    digits = np.frombuffer(
        b"".join(config.sign(SimilarityConfig().shingle_sets(texts)).to_pylist()), "<u2"
    )
    distances = np.not_equal(*digits.reshape(-1, 2, 130).transpose(1, 0, 2)).sum(axis=1)
    assert distances.mean() == pytest.approx(130 * 0.25, rel=0.02)
    assert distances.var() == pytest.approx(130 * 0.25 * 0.75, rel=0.15)
    assert config.miss_chance(0.75) < 1 / 8_000 and config.miss_chance(0.8) < 1 / 7e6


def test_handles_nulls_duplicate_ids_extra_columns_and_empty_input(spark):
    rows = [
        (None, "a b c"),
        (None, "a b c"),
        (4, "a b c"),
        (4, "a b c"),
        (2, "A b c"),
        (1, None),
    ]
    df = with_extra_columns(
        make_documents_with_ids(spark, rows),
        "signature",
        "node",
        "component_id",
        "fields",
        "kept",
    )
    assert collect_sorted_rows(find_near_duplicate_documents(df)) == [
        (1, 0, 1, True),
        (2, 1, 2, True),
        *2 * [(4, 1, 2, False)],
        *2 * [(None, 1, None, True)],
    ]
    assert collect_sorted_rows(find_near_duplicate_documents(df.limit(0))) == []

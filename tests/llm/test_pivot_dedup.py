"""Tests for near-duplicate embedding detection against a brute-force reference."""

import numpy as np
import pytest

from reelward.llm import queries, sql
from reelward.llm.pivot_dedup import (
    PivotIndexConfig,
    choose_pivots,
    find_near_duplicate_vectors,
)
from reelward.sources.tables import create_small_dataframe
from tests.llm.support import with_extra_columns, read_sample, run_duckdb_query
from tests.support import assert_same, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def rotate_to_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity for each input vector."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors, labels):
    return create_small_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), EMBEDDINGS_SCHEMA
    )


def test_embedding_duplicates_match_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(
        sql.EMBEDDING_DUPLICATES, embeddings=read_sample(medium_dir, "embeddings")
    )
    assert_same(queries.embedding_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("strip_rows", [1_024, 40])
def test_dense_cluster_chains_and_exact_duplicates_match_brute_force(spark, strip_rows):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(500, 64))
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    cluster = rotate_to_cosine(base_vectors[[0] * 300], 0.9905, rng)
    near_misses = rotate_to_cosine(base_vectors[:60], 0.979, rng)
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *chain, cluster, cluster[:9], 3 * cluster[:9], near_misses]
        )
    )
    embeddings_df = table(
        spark, vectors, (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, index=PivotIndexConfig(strip_rows=strip_rows)
    )
    assert_same(
        result_df, run_duckdb_query(sql.EMBEDDING_DUPLICATES, embeddings=embeddings_df)
    )


@pytest.mark.parametrize("common_part", [0, 1.5], ids=["spread out", "in a cone"])
def test_recall_at_similarity_threshold(spark, common_part):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5_000, 64)) + common_part
    embeddings_df = table(
        spark,
        np.vstack([vectors, rotate_to_cosine(vectors, 0.9801, rng)]),
        [1] * 10_000,
    )
    result_pdf = find_near_duplicate_vectors(embeddings_df).toPandas()
    assert result_pdf.n_links.max() == 1 and result_pdf.n_links.mean() >= 0.99


def test_pivot_count_and_pairwise_similarity_are_bounded(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [rng.normal(size=(200, 32)), rotate_to_cosine(np.ones((200, 32)), 0.99, rng)]
    )
    pivots = choose_pivots(
        table(spark, vectors, [1] * 400).toDF("node", "embedding", "label"), 50
    )
    assert 10 < len(pivots) < 40 and np.triu(pivots @ pivots.T, 1).max() <= 0.8


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1e30, 1e30], 1), (31, [1e-30, 1e-30], 1), (31, [1e-30, 1e-30], 1)]
    embeddings_df = with_extra_columns(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        "n_links",
        "node",
        "point",
        "kept",
    )
    duplicates = [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings_df))
        == singletons[:-1] + duplicates + singletons[-1:]
    )
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings_df.limit(0))) == []
    )

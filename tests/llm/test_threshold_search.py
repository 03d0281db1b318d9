"""Tests for exact top-k search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelward.llm import queries, sql
from reelward.llm.threshold_search import SortedLists, quantize, top_inner_products
from reelward.sources.tables import create_small_dataframe
from tests.llm.support import with_extra_columns, read_sample, run_duckdb_query
from tests.support import assert_same, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(vectors, query_ids, k):
    matches = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return matches


def test_nearest_vectors_match_reference_sql_on_sample_and_edge_cases(
    spark, large_dir, tmp_path
):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [0.5, None],
        [float("nan"), 1.0],
        [-float("inf"), 0.0],
    ]
    edge_cases += [
        [-0.001, 0.999],
        [0.3],
        [-1.0, -1.0, 2.0],
        [-0.001, 0.999],
        [4e5, -4e5],
    ]
    rows = [
        (step * n + step // 51, vector)
        for step in (50, 51)
        for n, vector in enumerate(edge_cases)
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    pq.write_table(embeddings_df.toArrow(), tmp_path / "embeddings.parquet")
    for input_dir in (large_dir, str(tmp_path)):
        expected = run_duckdb_query(
            sql.NEAREST_VECTORS, embeddings=read_sample(input_dir, "embeddings")
        )
        assert_same(queries.nearest_vectors(spark, input_dir), expected)


@pytest.mark.parametrize(
    "spread", [2, 1_000, 10**9], ids=["many ties", "plain", "beyond doubles"]
)
def test_multi_block_search_matches_brute_force(spark, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (900, 3))
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, 100, 300
    )
    assert collect_sorted_rows(result_df) == brute_force_search(
        vectors, range(0, 900, 2), 4
    )


def test_sorted_list_search_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 1_000, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors)
    _, ids, _ = index.search(np.arange(20), vectors[:20], 5)
    assert ids.tolist() == [row[2] for row in brute_force_search(vectors, range(20), 5)]
    assert index.n_scored < 0.2 * 20 * len(vectors)


def test_handles_edge_case_rows(spark):
    rows = [(1, [1]), (1, [1]), (None, [9]), (2, None), (3, [2]), (3, [5]), (4, [-1])]
    edge_case_df = with_extra_columns(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), "block", "score", "rank"
    )
    assert collect_sorted_rows(
        top_inner_products(edge_case_df.filter("vec_id < 3"), edge_case_df, 5)
    ) == [
        (1, 1, 3, 5),
        (1, 2, 4, -1),
    ]
    assert (
        collect_sorted_rows(top_inner_products(edge_case_df, edge_case_df.limit(0), 5))
        == []
    )
    assert (
        collect_sorted_rows(top_inner_products(edge_case_df.limit(0), edge_case_df, 5))
        == []
    )
    quantized_df = spark.sql("SELECT array(1e30F) AS x").select(quantize("x", 256))
    assert quantized_df.first()[0] == [256 * int(np.float32(1e30))]


def test_large_magnitude_vectors_work_as_queries_and_candidates(spark, tmp_path):
    rows = [(0, [0.5, 0.25]), (1, [1e7, 0.0]), (2, [-0.3, 0.9]), (50, [1.0, 3e12])]
    table = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).toArrow()
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_duckdb_query(sql.NEAREST_VECTORS, embeddings=table)
    assert_same(queries.nearest_vectors(spark, str(tmp_path)), expected)


def test_int64_overflow_raises_only_for_top_k_scores(spark):
    def search_top_k(candidates, k):
        rows = enumerate([[3.0, 3.0, 1.0], *candidates])
        vectors_df = create_small_dataframe(
            spark, rows, "vec_id long, vector array<double>"
        )
        return collect_sorted_rows(
            top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k)
        )

    cancelling = [1e30, -1e30, 7.0]
    negative_overflow = [-1e30]
    positive_overflow = [2.0**62]
    assert search_top_k([cancelling, negative_overflow], 1) == [(0, 1, 1, 7)]
    for overflow_vector, k in ((negative_overflow, 2), (positive_overflow, 1)):
        with pytest.raises(Exception, match="vectors 0 and 2 leaves 64 bits"):
            search_top_k([cancelling, overflow_vector], k)

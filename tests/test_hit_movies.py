"""Tests for the nearest-neighbour models on skewed data where all users rate most hot movies."""

import numpy as np
import pyarrow as pa
import pytest

from reelward.operators.collaborative.blocks import TaskLimits
from reelward.operators.collaborative.crowd import DenseEntities
from reelward.operators.collaborative.measures import SimilaritySetting
from reelward.operators.collaborative.nearest import N_ORDERS, buckets, most_similar
from reelward.sources.workspace import materialize


def make_rating_matrix(n_users, n_hits, hit_share):
    """Return a user-by-movie matrix of half-star ratings (0 if unrated), with hot movies first."""
    rng = np.random.default_rng(n_hits)
    densities = np.append(np.full(n_hits, hit_share), np.full(300, 0.01))
    ratings = rng.integers(1, 11, (n_users, len(densities))) / 2
    return ratings * (rng.random(ratings.shape) < densities)


def materialize_ratings(spark, ratings):
    entity, context = np.nonzero(ratings)
    columns = {"entity": entity, "context": context, "rating": ratings[entity, context]}
    return materialize(spark.createDataFrame(pa.table(columns)))


def rank_similar_users(ratings, user, min_support):
    """Map each neighbour to its co-rated movie count and MSD similarity, most similar first."""
    rated_movies = np.flatnonzero(ratings[user])
    is_shared = ratings[:, rated_movies] > 0
    n_shared = is_shared.sum(axis=1)
    sum_squares = (
        is_shared * (ratings[:, rated_movies] - ratings[user, rated_movies]) ** 2
    ).sum(axis=1)
    msd = 1 / (1 + sum_squares / np.maximum(n_shared, 1))
    order = np.argsort(-msd.round(9), kind="stable")
    neighbours = order[(n_shared[order] >= min_support) & (order != user)]
    return {
        neighbour: (n_shared[neighbour], msd[neighbour]) for neighbour in neighbours
    }


@pytest.mark.parametrize(("n_hits", "hit_share"), [(5, 1), (20, 0.9)])
def test_approximate_neighbours_have_exact_scores_and_high_recall(
    spark, n_hits, hit_share
):
    ratings = make_rating_matrix(6_500, n_hits, hit_share)
    result_df = most_similar(
        materialize_ratings(spark, ratings), SimilaritySetting("msd", 5), 40
    ).filter("entity % 50 = 0")
    ranked = {
        user: rank_similar_users(ratings, user, 5)
        for user in range(0, len(ratings), 50)
    }
    score_cutoffs = {
        user: list(neighbours.values())[39][1] for user, neighbours in ranked.items()
    }
    n_recalled = 0
    for user, neighbour, n_shared, msd, _ in result_df.collect():
        assert (n_shared, msd) == pytest.approx(ranked[user].pop(neighbour))
        n_recalled += msd > score_cutoffs[user] - 1e-9
    assert n_recalled > 0.9 * 40 * len(ranked)


@pytest.mark.parametrize(
    ("n_hits", "bucket_entities", "is_exact"),
    [(5, 16, False), (20, 64, True), (50, 64, True)],
)
def test_recall_stays_high_with_many_buckets(spark, n_hits, bucket_entities, is_exact):
    ratings = make_rating_matrix(4_000, n_hits, hit_share=1)
    limits = TaskLimits(list_length=500, tile_rows=50_000)
    result_df = most_similar(
        materialize_ratings(spark, ratings),
        SimilaritySetting("msd", 5),
        20,
        limits,
        bucket_entities,
    )
    ranked = {
        user: rank_similar_users(ratings, user, 5)
        for user in range(0, len(ratings), 20)
    }
    top_k = {user: list(neighbours)[:20] for user, neighbours in ranked.items()}
    score_cutoffs = {
        user: ranked[user][neighbours[-1]][1] for user, neighbours in top_k.items()
    }
    n_recalled = n_rank_matches = 0
    for user, neighbour, n_shared, msd, rank_no in result_df.filter(
        "entity % 20 = 0"
    ).collect():
        assert (n_shared, msd) == pytest.approx(ranked[user].pop(neighbour))
        n_recalled += msd > score_cutoffs[user] - 1e-9
        n_rank_matches += neighbour == top_k[user][rank_no - 1]
    assert n_recalled >= 0.8 * 20 * len(ranked)
    assert (n_rank_matches == 20 * len(ranked)) == is_exact


@pytest.mark.parametrize("n_users", [1_000, 4_000])
def test_comparisons_per_user_are_independent_of_user_count(spark, n_users):
    ratings_df = materialize_ratings(spark, make_rating_matrix(n_users, 5, hit_share=1))
    dense_entities = DenseEntities(
        ratings_df.select("entity").distinct(), ratings_df, TaskLimits()
    )
    hot_movies = spark.range(5).selectExpr("id AS context", "2.75D AS mean")
    bucket_sizes = (
        buckets(dense_entities, hot_movies, bucket_entities=250)
        .groupBy("order_no", "bucket")
        .count()
    )
    assert (
        sum(size**2 for *_, size in bucket_sizes.collect()) == N_ORDERS * 250 * n_users
    )

"""Approximate nearest neighbor search, with recall measured on every run.

Non-dense entities get exact neighbors. A dense entity is compared with the entities it co-occurs
with in small contexts, and with those in its bucket in each of several random orderings of the
dense entities. The orderings use locality-sensitive hashing: the signs of random projections of the
ratings in large contexts keep similar entities close together (Charikar, STOC 2002). All scores
are exact.

With a fixed number of orderings, recall drops as the number of dense entities grows. Exact
neighbors are therefore also computed for a sample, and the number of orderings is doubled until
the sample meets ``MIN_RECALL``. If that would cost more than comparing all pairs, the search falls
back to exact neighbors for all dense entities.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import to_columns
from reelward.functions.numbers import score_sort_key
from reelward.operators.collaborative.blocks import TaskLimits
from reelward.operators.collaborative.crowd import DenseEntities
from reelward.operators.collaborative.kernels.dense import related_in_tile
from reelward.operators.collaborative.measures import (
    MEASURES,
    TERMS,
    SimilaritySetting,
    pair_schema,
)
from reelward.operators.collaborative.overlap import EntitySimilarities
from reelward.operators.ranking import (
    score_desc_order,
    add_running_total,
    top_k_per_group,
)
from reelward.operators.reshaping import union_by_name
from reelward.sources.workspace import materialize

# Minimum recall@k. A neighbor is a hit if it scores at least as high as the last exact neighbor.
MIN_RECALL = 0.8
# The initial number of random orderings.
N_ORDERS = 6
BUCKET_ENTITIES = 2_048
_N_PROJECTIONS = 24
_SAMPLE_ENTITIES = 2_000
# Upper bound on the probability that a single check of the sample passes when recall is too low.
_FAILURE_PROBABILITY = 1e-4
# Cost of a bucket comparison relative to a tile comparison, as each ordering shuffles the ratings.
_BUCKET_COST = 4
_log = logging.getLogger(__name__)


def most_similar(
    ratings: DataFrame,
    setting: SimilaritySetting,
    k: int,
    limits: TaskLimits = TaskLimits(),
    bucket_entities: int = BUCKET_ENTITIES,
) -> DataFrame:
    """Return up to ``k`` neighbors (``other``) per entity, with ``n_shared``, measure and rank."""
    similarities = EntitySimilarities(
        ratings, [setting.measure], setting.min_support, limits
    )
    neighbors = similarities.pairs(k=k)
    if similarities.crowd:
        neighbors = union_by_name(
            [
                neighbors,
                _find_dense_neighbors(similarities, setting, k, bucket_entities),
            ]
        )
    return top_k_per_group(
        neighbors, ["entity"], score_desc_order(setting.measure, "other"), k
    )


def _find_dense_neighbors(
    similarities: EntitySimilarities,
    setting: SimilaritySetting,
    k: int,
    bucket_entities: int,
) -> DataFrame:
    """Find the neighbors of dense entities, adding orderings until ``MIN_RECALL`` is met.

    Falls back to an exact search when that is cheaper.
    """
    dense = similarities.crowd
    ratings = similarities.crowd.ratings
    measure = setting.measure
    if dense.entities.count() <= _SAMPLE_ENTITIES:
        return dense.most_similar(setting, k)
    sample = dense.entities.orderBy(F.xxhash64("entity"), "entity").limit(
        _SAMPLE_ENTITIES
    )
    ground_truth = materialize(
        replace(dense, entities=materialize(sample)).most_similar(setting, k)
    )
    context_stats = ratings.groupBy("context").agg(
        *to_columns("count(*) n", "avg(rating) mean")
    )
    large_contexts = materialize(
        context_stats.filter(f"n > {dense.limits.list_length}")
    )
    neighbors = _score_pairs(
        similarities.crowd_candidates(large_contexts, k), ratings, measure
    )
    n_entities = ratings.select("entity").distinct().count()
    first_order = 1
    last_order = N_ORDERS
    while True:
        assignments = buckets(
            dense, large_contexts, bucket_entities, first_order, last_order
        )
        candidates = union_by_name(
            [neighbors, _search_within_buckets(assignments, dense, setting, k)]
        )
        deduplicated = candidates.dropDuplicates(["entity", "other"])
        top_k = top_k_per_group(
            deduplicated, ["entity"], score_desc_order(measure, "other"), k
        )
        neighbors = materialize(top_k.drop("rank_no"))
        n_hits = _count_hits(neighbors, ground_truth, measure)
        n_expected = ground_truth.count()
        _log.info(
            "%d orders find %d of the sample's %d best", last_order, n_hits, n_expected
        )
        if _meets_min_recall(n_hits, n_expected, k):
            return neighbors
        first_order = last_order + 1
        last_order = 2 * last_order
        if last_order * bucket_entities * _BUCKET_COST > n_entities:
            _log.info(
                "%d orders would cost more than exact lists; making those", last_order
            )
            return dense.most_similar(setting, k)


def _count_hits(neighbors: DataFrame, ground_truth: DataFrame, measure: str) -> int:
    """Count the neighbors that score at least as high as their entity's last exact neighbor."""
    min_scores = ground_truth.groupBy("entity").agg(
        F.min(score_sort_key(measure)).alias("lowest")
    )
    return (
        neighbors.join(min_scores, "entity")
        .filter(score_sort_key(measure) >= F.col("lowest"))
        .count()
    )


def _meets_min_recall(n_hits: int, n_expected: int, k: int) -> bool:
    """Return whether the sample's recall exceeds ``MIN_RECALL`` by at least the sampling error.

    Uses Hoeffding's inequality: each entity's share of the excess lies in a range of width ``k``.
    """
    error_margin = k * math.sqrt(
        _SAMPLE_ENTITIES * math.log(1 / _FAILURE_PROBABILITY) / 2
    )
    return n_hits - MIN_RECALL * n_expected >= error_margin


def buckets(
    dense: DenseEntities,
    large_contexts: DataFrame,
    bucket_entities: int,
    first_order: int = 1,
    last_order: int = N_ORDERS,
) -> DataFrame:
    """Assign each entity a ``bucket`` per ``order_no`` from its ratings in ``large_contexts``."""

    def build_sign_expr(projection_idx: int) -> str:
        weight = f"xxhash64(context, order_no, {projection_idx}) / {2.0**63}"
        return f"sum({weight} * (rating - mean)) > 0"

    dense_ratings = dense.own(dense.ratings)
    signs_expr = (
        f"array({', '.join(map(build_sign_expr, range(_N_PROJECTIONS)))}) AS sides"
    )
    hashed = (
        dense_ratings.join(large_contexts, "context")
        .withColumn(
            "order_no", F.explode(F.sequence(F.lit(first_order), F.lit(last_order)))
        )
        .groupBy("order_no", "entity")
        .agg(*to_columns(signs_expr, "bit_xor(xxhash64(context, rating)) AS taste"))
        .join(dense_ratings.groupBy("entity").count(), "entity")
    )
    # An entity with very many ratings counts as several entities toward the bucket size.
    entity_size = F.ceil(F.col("count") * bucket_entities / dense.limits.tile_rows)
    with_positions = add_running_total(
        hashed, ["order_no"], ["sides", "taste", "entity"], entity_size, "place"
    )
    return with_positions.selectExpr(
        "order_no", "entity", f"(place - 1) div {bucket_entities} AS bucket"
    )


def _search_within_buckets(
    assignments: DataFrame, dense: DenseEntities, setting: SimilaritySetting, k: int
) -> DataFrame:
    def score_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entity_ratings = pa.Table.from_batches(list(batches))
        other_ratings = entity_ratings.rename_columns({"entity": "other"})
        yield from related_in_tile(
            entity_ratings, other_ratings, [setting.measure], setting.min_support, k
        )

    ratings_by_bucket = assignments.join(dense.ratings, "entity").groupBy(
        "order_no", "bucket"
    )
    return ratings_by_bucket.applyInArrow(score_bucket, pair_schema([setting.measure]))


def _score_pairs(pairs: DataFrame, ratings: DataFrame, measure: str) -> DataFrame:
    """Compute ``n_shared`` and the measure for each pair over all of its shared contexts."""
    terms, formula = MEASURES[measure]
    sums = [
        F.sum(TERMS[term](F.col("rating"), F.col("other_rating"))) for term in terms
    ]
    other_ratings = ratings.selectExpr(
        "entity AS other", "context", "rating AS other_rating"
    )
    return (
        pairs.select("entity", "other")
        .join(ratings, "entity")
        .join(other_ratings, ["other", "context"])
        .groupBy("entity", "other")
        .agg(
            F.count("*").alias("n_shared"), formula(F.count("*"), *sums).alias(measure)
        )
    )

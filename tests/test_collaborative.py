"""Tests for each collaborative filtering execution strategy against a brute-force reference."""

from collections import defaultdict
from functools import cache
from itertools import combinations, product
from math import sqrt
from random import Random
from statistics import fmean

import pytest
from reelward.operators.collaborative.blocks import EntityBlocks, TaskLimits
from reelward.operators.collaborative.crowd import DenseEntities
from reelward.operators.collaborative.measures import MEASURES
from reelward.operators.collaborative.overlap import find_related_pairs
from reelward.plans.movies.training import training_ratings
from reelward.sources.tables import create_small_dataframe
from reelward.sources.workspace import materialize
from tests.support import collect_by_key

K = 3
LIMITS_BY_STRATEGY = {
    "blocks alone": TaskLimits(),
    "hubs": TaskLimits(list_length=30, block_work=500),
    "hubs and heavy entities": TaskLimits(
        list_length=12, list_readers=25, entity_work=70
    ),
    "joins alone": TaskLimits(entity_work=0),
    "a crowd in tiles": TaskLimits(
        12, 25, entity_work=70, few_entities=0, tile_rows=150
    ),
}
parametrize_strategies = pytest.mark.parametrize(
    "limits", LIMITS_BY_STRATEGY.values(), ids=LIMITS_BY_STRATEGY
)


def make_ratings():
    """Generate skewed ratings, using few distinct values to produce many ties.

    Three contexts are very popular, three are moderately popular, and two entities are very active.
    """
    rng = Random(3)
    context_probabilities = [0.9, 0.7, 0.65, 0.35, 0.3, 0.3] + [0.06] * 44
    ratings = {
        (entity, context): rng.choice([0.5, 3.0, 4.5, 5.0])
        for entity, (context, probability) in product(
            range(-2, 58), enumerate(context_probabilities)
        )
        if rng.random() < (0.8 if entity in (5, 40) else probability)
    }
    return ratings | {(70, 0): 3.0, (70, 1): 3.0, (71, 60): 4.5}


RATINGS = make_ratings()
OF_ENTITY = defaultdict(dict)
OF_CONTEXT = defaultdict(dict)
for (rater, rated), stars in RATINGS.items():
    OF_ENTITY[rater][rated] = OF_CONTEXT[rated][rater] = stars
UNRATED = [pair for pair in product(OF_ENTITY, OF_CONTEXT) if pair not in RATINGS]
TARGETS = [pair for n, pair in enumerate(UNRATED) if pair[1] < 4 or n % 9 == 0]
TARGETS += [(99, 0), (99, 20), (5, 99), (99, 99)]
GLOBAL_MEAN = fmean(RATINGS.values())


@cache
def compare(entity, other):
    """Return the shared context count and, if the entities overlap, all pairwise measures."""
    entity_ratings = OF_ENTITY.get(entity, {})
    other_ratings = OF_ENTITY.get(other, {})
    co_ratings = [
        (entity_ratings[context], other_ratings[context])
        for context in entity_ratings
        if context in other_ratings
    ]
    if not co_ratings:
        return {"n_shared": 0}
    norm_product = sqrt(
        sum(a * a for a, _ in co_ratings) * sum(b * b for _, b in co_ratings)
    )
    return {
        "n_shared": len(co_ratings),
        "msd": 1 / (1 + fmean((a - b) ** 2 for a, b in co_ratings)),
        "cosine": sum(a * b for a, b in co_ratings) / norm_product,
        "mean_diff": fmean(a - b for a, b in co_ratings),
    }


def rank_neighbours(entity, context, config):
    """Return (neighbour, score) pairs by descending score, breaking ties by ID."""
    scores = {
        other: compare(entity, other)[config.measure]
        for other in OF_CONTEXT.get(context, {})
        if compare(entity, other)["n_shared"] >= config.min_support
    }
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))


def weighted_neighbour_deviation(entity, context, config, deviation_fn):
    neighbours = rank_neighbours(entity, context, config)[:K]
    weighted_sum = sum(
        sim * deviation_fn(other, RATINGS[other, context]) for other, sim in neighbours
    )
    return weighted_sum / sum(sim for _, sim in neighbours) if neighbours else 0


def entity_mean(entity):
    return fmean(OF_ENTITY[entity].values())


def clip_to_scale(estimate):
    return min(max(estimate, 0.5), 5.0)


def predict_mean_centred(entity, context, config):
    deviation = weighted_neighbour_deviation(
        entity, context, config, lambda other, rating: rating - entity_mean(other)
    )
    return clip_to_scale(entity_mean(entity) + deviation)


def compute_biases():
    entity_biases = defaultdict(float)
    context_biases = defaultdict(float)
    for _ in range(10):
        for context, observed in OF_CONTEXT.items():
            residual_sum = sum(
                rating - GLOBAL_MEAN - entity_biases[entity]
                for entity, rating in observed.items()
            )
            context_biases[context] = residual_sum / (10 + len(observed))
        for entity, observed in OF_ENTITY.items():
            residual_sum = sum(
                rating - GLOBAL_MEAN - context_biases[context]
                for context, rating in observed.items()
            )
            entity_biases[entity] = residual_sum / (15 + len(observed))
    return entity_biases, context_biases


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(*pair, rating) for pair, rating in RATINGS.items()]
    return materialize(
        create_small_dataframe(spark, rows, "entity long, context long, rating double")
    )


@pytest.fixture(scope="module")
def targets(spark):
    return materialize(
        create_small_dataframe(spark, TARGETS, "entity long, context long")
    )


def test_only_entities_above_work_limit_are_marked_heavy(ratings):
    blocks = EntityBlocks(ratings, ratings, "context", TaskLimits(entity_work=150))
    heavy_entities = {row.entity for row in blocks.heavy_reads.collect()}
    work_by_entity = {
        entity: sum(len(OF_CONTEXT[context]) for context in OF_ENTITY[entity])
        for entity in OF_ENTITY
    }
    assert heavy_entities == {
        entity for entity in work_by_entity if work_by_entity[entity] > 150
    }
    assert 0 < len(heavy_entities) < len(work_by_entity)


@parametrize_strategies
@pytest.mark.parametrize("min_support", [1, 3])
def test_related_pairs_match_brute_force(ratings, limits, min_support):
    actual = collect_by_key(
        find_related_pairs(ratings, list(MEASURES), min_support, limits),
        "entity",
        "other",
    )
    pairs = combinations(sorted(OF_ENTITY), 2)
    assert set(actual) == {
        pair for pair in pairs if compare(*pair)["n_shared"] >= min_support
    }
    for pair, row in actual.items():
        assert row[2:] == pytest.approx(tuple(compare(*pair).values()))


def test_entities_too_large_for_a_tile_fall_back_to_joins(ratings):
    dense, fallback_df = DenseEntities.among(
        ratings, ratings, TaskLimits(few_entities=0, tile_rows=30)
    )
    assert {row.entity for row in fallback_df.collect()} == {5, 40}
    assert set(collect_by_key(dense.entities, "entity")) == set(OF_ENTITY) - {5, 40}

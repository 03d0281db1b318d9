"""Tests for a single alternating least squares (ALS) half-step against a NumPy reference."""

import numpy as np
import pytest

from reelward.operators.collaborative import factors
from reelward.sources.tables import create_small_dataframe
from reelward.sources.workspace import ScratchSpace


@pytest.mark.parametrize("hot", [[], [2, 7]])
def test_als_solve_matches_numpy_with_and_without_hot_keys(spark, monkeypatch, hot):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 3))
    rating_matrix = rng.normal(size=(20, 30))
    is_rated = rng.random(rating_matrix.shape) < 0.4
    rows = zip(*np.nonzero(is_rated), rating_matrix[is_rated])
    ratings = create_small_dataframe(
        spark, rows, "entity long, context long, rating double"
    )
    fixed_factors = create_small_dataframe(
        spark, enumerate(vectors), "context long, factors array<double>"
    )
    monkeypatch.setattr(factors, "hot_keys", lambda *_: hot)
    with ScratchSpace(spark) as scratch:
        als_side = factors._AlsSide(ratings, "entity", "context", scratch)
        actual = sorted(als_side.solve(fixed_factors, 3, 0.1).collect())
        als_side.blocks.unpersist()
    assert [entity for entity, _ in actual] == list(range(20))
    for entity, fitted in actual:
        x = vectors[is_rated[entity]]
        y = rating_matrix[entity, is_rated[entity]]
        assert fitted == pytest.approx(
            np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(3), x.T @ y)
        )

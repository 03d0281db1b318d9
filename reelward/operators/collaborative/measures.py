"""Pairwise measures computed over the contexts that two entities share.

The formulas use only arithmetic operators, so they work on both Spark columns and NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

# The contribution of one shared context to each of a pair's sums, given the two ratings.
TERMS = {
    "difference": lambda x, y: x - y,
    "squared_difference": lambda x, y: (x - y) * (x - y),
    "product": lambda x, y: x * y,
    "own_square": lambda x, y: x * x,
    "other_square": lambda x, y: y * y,
}


class Measure(NamedTuple):
    """A ``formula`` that takes the number of shared contexts and the sums of the ``terms``."""

    terms: Sequence[str]
    formula: Callable


MEASURES = {
    "msd": Measure(
        ["squared_difference"], lambda n, sum_sq_diff: 1 / (1 + sum_sq_diff / n)
    ),
    "cosine": Measure(
        ["product", "own_square", "other_square"],
        lambda n, sum_xy, sum_xx, sum_yy: sum_xy / (sum_xx * sum_yy) ** 0.5,
    ),
    "mean_diff": Measure(["difference"], lambda n, sum_diff: sum_diff / n),
}
SIMILARITIES = ("msd", "cosine")


class SimilaritySetting(NamedTuple):
    """A measure and the minimum number of shared contexts for two entities to be *related*."""

    measure: str = "msd"
    min_support: int = 1


def required_terms(measures: Iterable[str]) -> list[str]:
    """Return the distinct terms that must be summed to compute the measures."""
    return sorted({term for name in measures for term in MEASURES[name].terms})


def pair_schema(measures: Iterable[str]) -> str:
    """Return the DDL schema for a table of related pairs."""
    return ", ".join(
        ["entity long, other long, n_shared long", *[f"{m} double" for m in measures]]
    )

"""Arithmetic on ``array<double>`` columns, which are given by name.

Cosine similarity is the dot product of two ``unit`` vectors, and Pearson correlation is the same
for ``centered`` vectors, so one search serves both measures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vectors of equal length."""
    return F.expr(_array_sum_sql(f"zip_with({left}, {right}, (_a, _b) -> _a * _b)"))


def l2_normalize(vector: str) -> Column:
    """Scale a vector to unit L2 norm. A zero vector is returned unchanged."""
    norm = f"sqrt({_array_sum_sql(f'transform({vector}, _a -> _a * _a)')})"
    return _combine_with_scalar(vector, norm, "if(_b > 0, _a / _b, 0D)")


def mean_center(vector: str) -> Column:
    """Subtract the vector's mean from each element."""
    return _combine_with_scalar(
        vector, f"{_array_sum_sql(vector)} / size({vector})", "_a - _b"
    )


def sparse(vector: str) -> Column:
    """Return a struct with the indices (``places``) and ``values`` of the nonzero elements."""
    indices = f"array_compact(transform({vector}, (_a, _i) -> if(_a != 0, _i, NULL)))"
    return F.expr(
        f"named_struct('places', {indices}, 'values', filter({vector}, _a -> _a != 0))"
    )


def varies(vector: str) -> Column:
    """Check whether the vector is non-constant, which is required for correlation."""
    return F.expr(f"array_min({vector}) < array_max({vector})")


def _array_sum_sql(vector: str) -> str:
    return f"aggregate({vector}, 0D, (_sum, _term) -> _sum + _term)"


def _combine_with_scalar(vector: str, scalar: str, element_expr: str) -> Column:
    """Apply ``element_expr`` to each element ``_a`` and the scalar ``_b``.

    The scalar is evaluated outside the lambda to avoid recomputing it for every element.
    """
    repeated = f"array_repeat({scalar}, size({vector}))"
    return F.expr(f"zip_with({vector}, {repeated}, (_a, _b) -> {element_expr})")

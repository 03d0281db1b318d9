"""Helpers for building expressions over many columns with arbitrary names.

Every ``Column`` operation is a JVM call, so wide expressions are built as SQL strings.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(number: float | None) -> str:
    """Format a number as a SQL double literal."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND, returning ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def typed_array_sql(elements: Iterable[str], element_type: str) -> str:
    """Build SQL for an array that keeps its element type even when empty."""
    return f"cast(array({', '.join(elements)}) AS array<{element_type}>)"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.expr(quoted(name))


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, it takes one JVM call and is typed when empty."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_index(
    values: Iterable[object], element_type: str, index_col: str
) -> Column:
    """Look up the value at the zero-based index in ``index_col``, or null if there is none."""
    return F.get(array_literal(values, element_type), index_col)


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expression strings to columns."""
    return [F.expr(expr) for expr in exprs]


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms row-wise, treating nulls as 0."""
    zero = F.lit(0)
    return reduce(operator.add, (F.coalesce(term, zero) for term in terms), zero)

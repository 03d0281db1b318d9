"""Cleaning rules that fix values or filter rows. Multi-column rules are returned as SQL strings."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import (
    all_of,
    column,
    double_literal,
    quoted,
    text_literal,
)


def is_complete(names: Collection[str]) -> str:
    """Build a predicate that is true when none of the columns is null."""
    return all_of(f"{quoted(name)} IS NOT NULL" for name in names)


def exceeds_limits(
    limits: Mapping[str, float], truncated: Collection[str] = ()
) -> dict[str, str]:
    """Build a predicate per column that is true strictly above its limit, and false for null.

    The fractional part of ``truncated`` columns is ignored.
    """

    def build_predicate(name: str, limit: float) -> str:
        comparison = (
            f">= {math.floor(limit) + 1}"
            if name in truncated
            else f"> {double_literal(limit)}"
        )
        return f"({quoted(name)} {comparison}) IS TRUE"

    return {name: build_predicate(name, limit) for name, limit in limits.items()}


def excludes_values(excluded: Mapping[str, str]) -> str:
    """Build a predicate that is true when no column equals its excluded value. Nulls pass."""
    return all_of(
        f"{quoted(name)} IS DISTINCT FROM {text_literal(value)}"
        for name, value in excluded.items()
    )


def remap_categories(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Remap a column using a lookup table of (old, new) pairs. Unmatched values are unchanged."""
    return (
        df.join(mapping.toDF("_old", "_new"), column(col_name) == F.col("_old"), "left")
        .withColumn(col_name, F.coalesce("_new", column(col_name)))
        .drop("_old", "_new")
    )


def fill_mode(df: DataFrame, col_name: str) -> DataFrame:
    """Fill nulls in a column with its mode, breaking ties by the lowest value."""
    mode_df = (
        df.select(column(col_name).alias("value"))
        .dropna()
        .groupBy("value")
        .count()
        .selectExpr("min_by(value, struct(-count, value))")
    )
    return df.withColumn(col_name, F.coalesce(column(col_name), mode_df.scalar()))

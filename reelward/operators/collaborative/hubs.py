"""Skew handling for the few contexts too large to self-join: popular movies and shared accounts.

An entity's ratings in these *hot contexts* are stored as a short array, its *signature*. The hot
contexts' contribution to any pair's sums is then computed from the two signatures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import typed_array_sql, total
from reelward.operators.collaborative.measures import MEASURES, TERMS
from reelward.operators.joins import find_hot_keys, tiled_join
from reelward.sources.workspace import materialize


@dataclass(frozen=True)
class HotContexts:
    """The most-rated contexts, in descending order of rating count.

    Attributes:
        ids: The hot context ids, in the same order as the elements of a signature.
        signatures: ``entity`` and ``signature`` for each entity that rated any hot context.
    """

    ids: Sequence[int]
    signatures: DataFrame | None

    @classmethod
    def find(
        cls, ratings: DataFrame, count_threshold: int, max_contexts: int
    ) -> HotContexts:
        """Build signatures for the contexts with more than ``count_threshold`` ratings."""
        ids = find_hot_keys(ratings, "context", count_threshold, max_contexts)
        if not ids:
            return cls(ids, None)
        hot_ratings = ratings.filter(F.col("context").isin(ids))
        signature = pivot_to_array("context", ids, "rating").alias("signature")
        return cls(ids, materialize(hot_ratings.groupBy("entity").agg(signature)))

    def slot(self) -> Column:
        """Return the zero-based index of ``context`` in a signature, or null if it is not hot."""
        ids = typed_array_sql(map(str, self.ids), "long")
        return F.expr(f"int(nullif(array_position({ids}, context), 0) - 1)")

    def holds(self) -> Column:
        """Return whether ``context`` is a hot context."""
        return F.col("context").isin(*self.ids)

    def sign(self, df: DataFrame, side: str) -> DataFrame:
        """Add ``<side>_signature`` for the entity in column ``side``; null if it has none."""
        if self.signatures is None:
            return df.selectExpr(
                "*", f"cast(NULL AS array<double>) AS {side}_signature"
            )
        return df.join(self.signatures.toDF(side, f"{side}_signature"), side, "left")

    def n_shared(self) -> Column:
        """Count the hot contexts rated in both ``entity_signature`` and ``other_signature``."""
        return total(F.when(is_shared, 1) for is_shared, _, _ in self._slots())

    def summed(self, term: str) -> Column:
        """Sum ``term`` over the co-rated hot contexts."""
        return total(
            F.when(is_shared, TERMS[term](*pair)) for is_shared, *pair in self._slots()
        )

    def measure(self, name: str) -> Column:
        """Compute a measure over only the co-rated hot contexts; null if there are none."""
        terms, formula = MEASURES[name]
        n_shared = self.n_shared()
        return F.when(n_shared > 0, formula(n_shared, *map(self.summed, terms)))

    def meet_raters(
        self, queries: DataFrame, groups: DataFrame, min_support: int
    ) -> DataFrame:
        """Join each hot ``context`` and ``entity_signature`` to its related groups of raters.

        ``groups`` has one row per ``signature``, which is returned as ``other_signature`` along
        with its ``rating`` in that context.
        """
        candidates = (
            groups.withColumnRenamed("signature", "other_signature")
            .selectExpr(
                "*",
                f"explode({typed_array_sql(map(str, self.ids), 'long')}) AS context",
            )
            .withColumn("rating", F.col("other_signature")[self.slot()])
            .dropna(subset="rating")
        )
        return tiled_join(queries, candidates, "context").filter(
            self.n_shared() >= min_support
        )

    def _slots(self) -> list[tuple[Column, Column, Column]]:
        pairs = (
            (f"entity_signature[{i}]", f"other_signature[{i}]")
            for i in range(len(self.ids))
        )
        return [
            (F.expr(f"{own} + {other} IS NOT NULL"), F.expr(own), F.expr(other))
            for own, other in pairs
        ]


def pivot_to_array(id_col: str, ids: Sequence[int], value_expr: str) -> Column:
    """Aggregate ``value_expr`` into an array with one element per id, null for missing ids."""
    elements = (
        f"max(if({id_col} = {pivot_id}, {value_expr}, NULL))" for pivot_id in ids
    )
    return F.expr(typed_array_sql(elements, "double"))

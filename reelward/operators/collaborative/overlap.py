"""Similarity joins and neighbor search that avoid materializing all entity pairs.

Entities are matched on the regular (non-hot) contexts they share, and their signatures add the
contribution of hot contexts. Most entities are compared within their block, which emits only the
requested pairs. A few heavy entities use a join instead, so that Spark spreads their aggregation
over many tasks. When there are many, they are treated as dense entities and compared in tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import to_columns, total
from reelward.operators.collaborative import TARGET_KEYS
from reelward.operators.collaborative.blocks import EntityBlocks, TaskLimits
from reelward.operators.collaborative.crowd import DenseEntities
from reelward.operators.collaborative.hubs import HotContexts
from reelward.operators.collaborative.kernels.pairs import (
    partners_in_block,
    related_in_block,
)
from reelward.operators.collaborative.measures import (
    MEASURES,
    TERMS,
    SimilaritySetting,
    pair_schema,
    required_terms,
)
from reelward.operators.joins import tiled_join
from reelward.operators.ranking import score_desc_order, top_k_per_group
from reelward.operators.reshaping import union_by_name
from reelward.sources.workspace import materialize, materialize_compact

# Limits on the number of hot contexts. Comparing signatures pairwise requires few distinct ones;
# otherwise only their width matters. Raters of any remaining large contexts become dense entities.
_MAX_COMPARED_HOT_CONTEXTS = 4
_MAX_HOT_CONTEXTS = 16
_NEIGHBOR_SCHEMA = (
    "setting int, entity long, context long, other long, rating double, score double, "
    "hub_score double"
)


def find_related_pairs(
    ratings: DataFrame,
    measures: Sequence[str],
    min_support: int,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return every related pair (``entity < other``) with its ``n_shared`` and ``measures``."""
    similarities = EntitySimilarities(ratings, measures, min_support, limits)
    pairs = similarities.pairs(only_higher=True)
    return (
        pairs.union(similarities.crowd.related(measures, min_support))
        if similarities.crowd
        else pairs
    )


class EntitySimilarities:
    """Finds and scores related entity pairs. Any dense entities are exposed as ``crowd``."""

    def __init__(
        self,
        ratings: DataFrame,
        measures: Sequence[str],
        min_support: int,
        limits: TaskLimits,
    ) -> None:
        self._measures = measures
        self._min_support = min_support
        self._limits = limits
        self._hubs = HotContexts.find(ratings, limits.list_length, _MAX_HOT_CONTEXTS)
        self._meetings = _meetings(ratings, self._hubs, n_skipped=min_support - 1)
        self._blocks = EntityBlocks(
            self._meetings, _rename_entity_to_other(self._meetings), "context", limits
        )
        self.crowd, self._heavy_reads = DenseEntities.among(
            self._blocks.heavy_reads, ratings, limits
        )

    def pairs(self, only_higher: bool = False, k: int | None = None) -> DataFrame:
        """Pair each non-dense entity with every related ``other``, or with its top ``k``."""
        return self._pairs(
            self._blocks, self._heavy_reads, self._meetings, only_higher, k
        )

    def crowd_candidates(self, large_contexts: DataFrame, k: int) -> DataFrame:
        """Return each dense entity's top ``k`` candidates matched outside ``large_contexts``.

        The scores are partial: they exclude large contexts that are not hot contexts.
        """
        postings = materialize(
            self._meetings.join(large_contexts, "context", "left_anti")
        )
        blocks = EntityBlocks(
            self.crowd.own(postings),
            _rename_entity_to_other(postings),
            "context",
            self._limits,
        )
        return self._pairs(blocks, blocks.heavy_reads, postings, only_higher=False, k=k)

    def _pairs(
        self,
        blocks: EntityBlocks,
        heavy_probes: DataFrame | None,
        postings: DataFrame,
        only_higher: bool,
        k: int | None,
    ) -> DataFrame:
        measures = self._measures
        min_support = self._min_support
        options = {"min_support": min_support, "only_higher": only_higher, "k": k}
        kernel = partial(related_in_block, measures=measures, **options)
        pairs = blocks.run(kernel, pair_schema(measures), only_higher=only_higher)
        if heavy_probes is None:
            return pairs
        sums = _aggregate_pair_sums(heavy_probes, postings, measures)
        candidates = _with_hot_contexts(
            sums.filter("entity < other") if only_higher else sums, self._hubs
        )
        scores = {name: _compute_score(name, self._hubs) for name in measures}
        heavy_pairs = candidates.filter(f"n_shared >= {min_support}").withColumns(
            scores
        )
        if k is not None:
            heavy_pairs = top_k_per_group(
                heavy_pairs, ["entity"], score_desc_order(measures[0], "other"), k
            )
        return pairs.union(heavy_pairs.select(*pairs.columns))


class NeighborSearch:
    """Finds the *neighbors* of distinct targets: related entities that rated the target's context.

    With a ``min_support`` of 1, any two raters of a hot context are related, which is too many
    pairs to enumerate. For a target in a hot context, the search then finds only the *close*
    neighbors, which share a regular context with its entity. The remaining *distant* neighbors
    must be derived from their signatures.

    If the targets cover only a few entities, pass an ``entity_filter`` that selects them.
    """

    def __init__(
        self,
        ratings: DataFrame,
        targets: DataFrame,
        settings: Sequence[SimilaritySetting],
        k: int | None = None,
        limits: TaskLimits = TaskLimits(),
        entity_filter: Column | str = "true",
    ) -> None:
        self.settings, self.k = list(settings), k
        min_support = min(setting.min_support for setting in settings)
        if min_support == 1:
            max_hot_contexts = n_skipped = _MAX_COMPARED_HOT_CONTEXTS
        else:
            max_hot_contexts = _MAX_HOT_CONTEXTS
            n_skipped = min_support - 1
        self.hubs = hot_contexts = HotContexts.find(
            ratings, limits.list_length, max_hot_contexts
        )
        self.has_distant_partners = min_support == 1 and bool(hot_contexts.ids)
        self._meetings = _meetings(ratings, hot_contexts, n_skipped)
        self.targets = hot_contexts.sign(targets.select(*TARGET_KEYS), "entity")

        neighbor_limit = F.lit(k).cast("int")
        # A target probes its context's posting list, unless the context is hot.
        queries = self.targets.select(
            "entity",
            F.col("context").alias("target"),
            F.when(~hot_contexts.holds(), F.col("context")).alias("context"),
            hot_contexts.slot().alias("slot"),
            F.when(
                ~(hot_contexts.holds() & self.has_distant_partners), neighbor_limit
            ).alias("n_wanted"),
            *to_columns(*_hot_context_rating_exprs(hot_contexts)),
        )
        probes = union_by_name([self._meetings.filter(entity_filter), queries])
        self._blocks = EntityBlocks(
            probes, _rename_entity_to_other(self._meetings), "context", limits
        )
        self.crowd, self._heavy_reads = DenseEntities.among(
            self._blocks.heavy_reads, ratings, limits
        )

    def partners(self) -> DataFrame:
        """Return each target's top ``k`` neighbors per 0-based ``setting``; all if ``k`` is None.

        Each row has the neighbor as ``other``, its ``rating`` in the target's context, the
        setting's measure as ``score`` and that measure over shared hot contexts only as
        ``hub_score``. Targets that can have distant neighbors get all of their close neighbors.
        Targets of dense entities are excluded.
        """
        neighbors = self._blocks.run(
            partial(partners_in_block, settings=self.settings), _NEIGHBOR_SCHEMA
        )
        heavy_probes = self._heavy_reads
        return (
            neighbors
            if heavy_probes is None
            else neighbors.unionByName(self._joined_partners(heavy_probes))
        )

    def hub_targets(self) -> DataFrame:
        """Return the targets that can have distant neighbors, with their ``entity_signature``."""
        hot_targets = self.targets.filter(self.hubs.holds()).dropna(
            subset="entity_signature"
        )
        return self.crowd.without(hot_targets) if self.crowd else hot_targets

    def _joined_partners(self, probes: DataFrame) -> DataFrame:
        measures = {setting.measure for setting in self.settings}
        sums = materialize(
            _aggregate_pair_sums(
                probes.filter("target IS NULL"), self._meetings, measures
            )
        )
        queries = probes.dropna(subset="target").select(
            *TARGET_KEYS, "target", "slot", "n_wanted"
        )
        raters = self._meetings.selectExpr("context", "entity AS other", "rating")
        regular_matches = tiled_join(queries, raters, "context").join(
            sums, ["entity", "other"], "left"
        )
        hot_matches = queries.dropna(subset="slot").join(sums, "entity")
        candidates = _with_hot_contexts(
            union_by_name([regular_matches, hot_matches]), self.hubs
        ).withColumns(
            {
                "context": F.col("target"),
                "rating": F.expr("nvl(rating, other_signature[slot])"),
            }
        )
        scores = {
            name: (_compute_score(name, self.hubs), self.hubs.measure(name))
            for name in measures
        }
        setting_structs = [
            F.struct(F.lit(setting_idx), F.lit(min_support), *scores[measure]).cast(
                "struct<setting: int, min_support: int, score: double, hub_score: double>"
            )
            for setting_idx, (measure, min_support) in enumerate(self.settings)
        ]
        neighbors = candidates.select("*", F.inline(F.array(*setting_structs))).filter(
            "rating IS NOT NULL AND n_shared >= min_support"
        )
        if self.k is not None:
            # When n_wanted is null, each neighbor gets its own group so the top-k filter keeps it.
            with_group_key = neighbors.selectExpr(
                "*", "if(n_wanted IS NULL, other, NULL) AS apart"
            )
            order = score_desc_order("score", "other")
            neighbors = top_k_per_group(
                with_group_key, ["setting", *TARGET_KEYS, "apart"], order, self.k
            )
        return neighbors.select(
            "setting", *TARGET_KEYS, "other", "rating", "score", "hub_score"
        )


def swap_entity_and_context(df: DataFrame) -> DataFrame:
    """Swap the ``entity`` and ``context`` columns."""
    return df.withColumns({"entity": F.col("context"), "context": F.col("entity")})


def _meetings(
    ratings: DataFrame, hot_contexts: HotContexts, n_skipped: int
) -> DataFrame:
    """Return the postings to match entities on, with signatures as ``hub0``, ``hub1``, ...

    Each entity's ``n_skipped`` largest hot contexts are dropped. A pair that shares more contexts
    than that still matches on its smallest one (prefix filtering, Chaudhuri et al., ICDE 2006).
    The remaining hot contexts get a null ``rating``, as the signatures already hold those values.
    """
    if n_skipped < 0:
        raise ValueError("min_support must be at least 1")
    if not hot_contexts.ids:
        return ratings.select(*TARGET_KEYS, "rating")
    n_larger_hot_contexts = "size(array_compact(slice(entity_signature, 1, slot)))"
    return materialize_compact(
        hot_contexts.sign(ratings, "entity")
        .withColumn("slot", hot_contexts.slot())
        .filter(f"slot IS NULL OR {n_larger_hot_contexts} >= {n_skipped}")
        .selectExpr(
            *TARGET_KEYS,
            "if(slot IS NULL, rating, NULL) AS rating",
            *_hot_context_rating_exprs(hot_contexts),
        )
    )


def _hot_context_rating_exprs(hot_contexts: HotContexts) -> list[str]:
    return [
        f"entity_signature[{slot}] AS hub{slot}"
        for slot in range(len(hot_contexts.ids))
    ]


def _rename_entity_to_other(postings: DataFrame) -> DataFrame:
    return postings.withColumnRenamed("entity", "other")


def _aggregate_pair_sums(
    probes: DataFrame, postings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures' terms over regular contexts for each matched ``entity`` and ``other``."""
    ratings = F.col("own_rating"), F.col("other_rating")
    cooccurrences = tiled_join(
        probes.selectExpr("context", "entity", "rating AS own_rating"),
        postings.selectExpr("context", "entity AS other", "rating AS other_rating"),
        "context",
    )
    return cooccurrences.groupBy("entity", "other").agg(
        F.count("own_rating").alias("n_ordinary"),
        *[
            F.sum(TERMS[term](*ratings)).alias(term)
            for term in required_terms(measures)
        ],
    )


def _with_hot_contexts(sums: DataFrame, hot_contexts: HotContexts) -> DataFrame:
    """Add both signatures and ``n_shared``, dropping self-pairs and pairs that share no context."""
    with_signatures = hot_contexts.sign(hot_contexts.sign(sums, "entity"), "other")
    n_shared = total([F.col("n_ordinary"), hot_contexts.n_shared()])
    return with_signatures.withColumn("n_shared", n_shared).filter(
        "entity != other AND n_shared > 0"
    )


def _compute_score(measure: str, hot_contexts: HotContexts) -> Column:
    terms, formula = MEASURES[measure]
    return formula(
        F.col("n_shared"),
        *[total([F.col(term), hot_contexts.summed(term)]) for term in terms],
    )

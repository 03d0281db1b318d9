"""Kernels that compute pairwise similarities for the entities in a block.

``reads`` holds probe rows: an ``entity`` and its ``rating`` in a ``context``. ``lists`` holds each
context's posting list of ``other`` entities and their ``rating``. Both also carry the rater's
signature (its ratings in hot contexts) as ``hub0``, ``hub1`` and so on. A query row is a probe row
with no rating and the queried context as its ``target``. If the target is a hot context, the row
has that context's ``slot`` and does not probe a posting list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from reelward.operators.collaborative.kernels import arrays
from reelward.operators.collaborative.measures import (
    MEASURES,
    TERMS,
    SimilaritySetting,
    required_terms,
)


def related_in_block(
    reads: pa.Table,
    lists: pa.Table,
    measures: Sequence[str],
    min_support: int,
    only_higher: bool,
    k: int | None,
) -> pa.Table:
    """Return all pairs meeting ``min_support``, or each entity's top ``k`` by the first measure."""
    pairs = _Pairs(reads.sort_by("entity"), lists, measures, only_higher)
    related_idx = np.flatnonzero(pairs.n_shared >= min_support)
    if k is not None:
        sort_keys = [
            arrays.descending_score_key(pairs.scores(measures[0], related_idx)[0]),
            pairs.other[related_idx],
        ]
        related_idx = related_idx[
            arrays.top_k_mask(arrays.factorize(pairs.entity[related_idx]), sort_keys, k)
        ]
    return pa.table(
        {
            "entity": pairs.entity[related_idx],
            "other": pairs.other[related_idx],
            "n_shared": pairs.n_shared[related_idx],
            **{name: pairs.scores(name, related_idx)[0] for name in measures},
        }
    )


def partners_in_block(
    reads: pa.Table, lists: pa.Table, settings: Sequence[SimilaritySetting]
) -> pa.Table:
    """Return the top ``n_wanted`` neighbors per setting and target, or all if it is null."""
    reads = reads.sort_by("entity")
    pairs = _Pairs(
        reads, lists, [setting.measure for setting in settings], only_higher=False
    )
    all_probe_idx, all_pair_idx, all_ratings = pairs.raters_of_targets()
    results = []
    for setting_idx, (measure, min_support) in enumerate(settings):
        related_idx = np.flatnonzero(pairs.n_shared[all_pair_idx] >= min_support)
        probe_idx = all_probe_idx[related_idx]
        pair_idx = all_pair_idx[related_idx]
        score, hot_score = pairs.scores(measure, pair_idx)
        sort_keys = [arrays.descending_score_key(score), pairs.other[pair_idx]]
        is_top_k = arrays.top_k_mask(
            probe_idx, sort_keys, reads["n_wanted"].to_numpy()[probe_idx]
        )
        columns = {
            "setting": np.full(len(probe_idx), setting_idx, np.int32),
            "entity": pairs.entity[pair_idx],
            "context": reads["target"].take(probe_idx),
            "other": pairs.other[pair_idx],
            "rating": all_ratings[related_idx],
            "score": score,
            "hub_score": pa.array(hot_score, from_pandas=True),
        }
        results.append(pa.table(columns).filter(is_top_k))
    return pa.concat_tables(results)


class _Pairs:
    """The join of probe rows (sorted by entity) and posting list entries, grouped by entity pair.

    Attributes:
        entity: Each pair's entity from the block, in ascending order.
        other: Each pair's other entity.
        n_shared: The number of contexts that each pair shares, including hot contexts.
    """

    def __init__(
        self,
        reads: pa.Table,
        lists: pa.Table,
        measures: Sequence[str],
        only_higher: bool,
    ) -> None:
        entity = reads["entity"].to_numpy()
        other = arrays.flatten_field(lists, "other")
        self._reads = reads
        self._ratings = arrays.flatten_field(lists, "rating")
        self._hubs = [
            (reads[name].to_numpy(), arrays.flatten_field(lists, name))
            for name in reads.column_names
            if name.startswith("hub")
        ]

        probe_idx, entry_idx = arrays.join_entries(reads, lists, "context")
        is_valid_pair = (np.less if only_higher else np.not_equal)(
            entity[probe_idx], other[entry_idx]
        )
        probe_idx = probe_idx[is_valid_pair]
        entry_idx = entry_idx[is_valid_pair]
        pair_keys = (
            arrays.factorize(entity)[probe_idx] * len(other)
            + arrays.factorize(other)[entry_idx]
        )
        pair_idx, representative_idx = arrays.group_by(pair_keys)
        self._matches = probe_idx, entry_idx, pair_idx
        self._read_of_pair = probe_idx[representative_idx]
        self._entry_of_pair = entry_idx[representative_idx]
        self.entity, self.other = entity[self._read_of_pair], other[self._entry_of_pair]

        *ratings, is_shared = _mask_shared_ratings(
            reads["rating"].to_numpy()[probe_idx], self._ratings[entry_idx]
        )
        self._sums = {
            term: np.bincount(pair_idx, TERMS[term](*ratings))
            for term in required_terms(measures)
        }
        self.n_shared = np.bincount(pair_idx, is_shared).astype(np.int64)
        for entity_ratings, other_ratings in self._hubs:
            self.n_shared += ~np.isnan(
                entity_ratings[self._read_of_pair] + other_ratings[self._entry_of_pair]
            )

    def scores(
        self, measure: str, pair_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the given related pairs over all shared contexts and over shared hot contexts."""
        terms, formula = MEASURES[measure]
        probe_idx = self._read_of_pair[pair_idx]
        entry_idx = self._entry_of_pair[pair_idx]
        n_shared_hot = np.zeros(len(pair_idx))
        hot_sums = np.zeros((len(terms), len(pair_idx)))
        for entity_ratings, other_ratings in self._hubs:
            *ratings, is_shared = _mask_shared_ratings(
                entity_ratings[probe_idx], other_ratings[entry_idx]
            )
            n_shared_hot += is_shared
            hot_sums += [TERMS[term](*ratings) for term in terms]
        total_sums = hot_sums + [self._sums[term][pair_idx] for term in terms]
        with np.errstate(invalid="ignore"):
            return formula(self.n_shared[pair_idx], *total_sums), formula(
                n_shared_hot, *hot_sums
            )

    def raters_of_targets(self) -> list[np.ndarray]:
        """Return the query row index, pair index and rating of each matched rater of a target.

        For a hot context, raters are looked up among the entity's existing pairs.
        """
        probe_idx, entry_idx, pair_idx = self._matches
        is_query = self._reads["target"].is_valid().to_numpy()[probe_idx]
        parts = [
            (
                probe_idx[is_query],
                pair_idx[is_query],
                self._ratings[entry_idx[is_query]],
            )
        ]
        for slot, (_, other_ratings) in enumerate(self._hubs):
            query_idx = np.flatnonzero(self._reads["slot"].to_numpy() == slot)
            match_idx, pair_idx = arrays.join_sorted(
                self._reads["entity"].to_numpy()[query_idx], self.entity
            )
            rating = other_ratings[self._entry_of_pair[pair_idx]]
            has_rated = ~np.isnan(rating)
            parts.append(
                (
                    query_idx[match_idx[has_rated]],
                    pair_idx[has_rated],
                    rating[has_rated],
                )
            )
        return arrays.union(parts)


def _mask_shared_ratings(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both rating arrays and a mask of the positions where both are present.

    Where either rating is missing, both are set to 0 so that they contribute to no term.
    """
    is_shared = ~np.isnan(left + right)
    return np.where(is_shared, left, 0.0), np.where(is_shared, right, 0.0), is_shared

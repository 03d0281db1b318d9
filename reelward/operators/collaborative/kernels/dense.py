"""All-pairs comparison of the entities on the two sides of a tile, using matrix multiplication.

``own`` holds each query ``entity`` with its ``rating`` in a ``context``, and ``theirs`` holds the
same for each ``other`` entity. A row of ``own`` with a null rating marks a prediction target. Pairs
are computed a few matrix rows at a time to bound memory use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelward.functions.numbers import SCORE_SCALE
from reelward.operators.collaborative import HIGHEST_RATING, LOWEST_RATING
from reelward.operators.collaborative.kernels import arrays
from reelward.operators.collaborative.measures import (
    MEASURES,
    SimilaritySetting,
    required_terms,
)

_CELLS_PER_CHUNK = 500_000
# A context gets a dense column if at least this fraction of pairs co-rate it, up to a size cap.
_DENSE_SHARE = 1 / 500
_MAX_DENSE_VALUES = 20_000_000
# Each term of ``measures.TERMS`` as {(own rating exponent, other rating exponent): coefficient}.
_POLYNOMIALS = {
    "difference": {(1, 0): 1, (0, 1): -1},
    "squared_difference": {(2, 0): 1, (0, 2): 1, (1, 1): -2},
    "product": {(1, 1): 1},
    "own_square": {(2, 0): 1},
    "other_square": {(0, 2): 1},
}


class _Chunk(NamedTuple):
    """Consecutive query entities from index ``first``, one per row, compared with all others."""

    first: int
    n_shared: np.ndarray
    scores: dict[str, np.ndarray]

    def levels(self, setting: SimilaritySetting) -> np.ndarray:
        """Quantize scores to integer sort keys at 9 decimal places; 0 for unrelated pairs."""
        shifted = (self.scores[setting.measure] + HIGHEST_RATING) * SCORE_SCALE
        return np.rint(
            np.where(self.n_shared >= setting.min_support, shifted, 0)
        ).astype(np.int64)


class _TileComparison:
    """A tile's ratings, with its sorted, distinct query entities (``askers``) and ``others``."""

    def __init__(self, own: pa.Table, theirs: pa.Table) -> None:
        self.askers = np.unique(own["entity"])
        self.others = np.unique(theirs["other"])
        entity, context, rating = _columns(own, "entity", "context", "rating")
        self._own = np.searchsorted(self.askers, entity), context, rating
        context, other, rating = _columns(theirs, "context", "other", "rating")
        self.raters = context, np.searchsorted(self.others, other), rating

    def chunks(self, measures: Sequence[str], min_width: int = 0) -> Iterator[_Chunk]:
        """Yield all query entities' scores in chunks sized for at least ``min_width`` columns."""
        if not len(self.askers) or not len(self.others):
            return
        (context, other_idx, rating), n_others = self.raters, len(self.others)
        dense_contexts = self._dense_contexts()
        other_matrix = _to_dense_matrix(
            other_idx, context, rating, n_others, dense_contexts
        ).T
        powers = {(0, 0)}.union(
            *(_POLYNOMIALS[term] for term in required_terms(measures))
        )
        other_by_power = {
            power: (other_matrix > 0) * other_matrix**power for _, power in powers
        }
        chunk_size = _CELLS_PER_CHUNK // max(n_others, min_width) + 1
        for start in range(0, len(self.askers), chunk_size):
            query_ids = self.askers[start : start + chunk_size]
            rows = slice(*np.searchsorted(self._own[0], [start, start + chunk_size]))
            query_idx, own_context, own_rating = (column[rows] for column in self._own)
            own_matrix = _to_dense_matrix(
                query_idx - start,
                own_context,
                own_rating,
                len(query_ids),
                dense_contexts,
            )
            sparse_idx = np.flatnonzero(~np.isin(own_context, dense_contexts))
            own_idx, entry_idx = arrays.join_sorted(own_context[sparse_idx], context)
            own_idx, sums = sparse_idx[own_idx], {}
            cell_idx = (query_idx[own_idx] - start) * n_others + other_idx[entry_idx]
            for i, j in powers:
                sums[i, j] = ((own_matrix > 0) * own_matrix**i) @ other_by_power[j]
                np.add.at(
                    sums[i, j].ravel(),
                    cell_idx,
                    own_rating[own_idx] ** i * rating[entry_idx] ** j,
                )
            n_shared = np.where(query_ids[:, None] == self.others, 0, sums[0, 0])
            yield _Chunk(
                start,
                n_shared,
                {name: _compute_measure(name, sums) for name in measures},
            )

    def _dense_contexts(self) -> np.ndarray:
        contexts, n_own = np.unique(self._own[1], return_counts=True)
        starts, ends = (
            np.searchsorted(self.raters[0], contexts, side)
            for side in ("left", "right")
        )
        densities = n_own / len(self.askers) * (ends - starts) / len(self.others)
        n_rows = max(len(self.others), len(self.askers))
        densest_idx = np.argsort(-densities)[: _MAX_DENSE_VALUES // n_rows]
        return np.sort(contexts[densest_idx[densities[densest_idx] >= _DENSE_SHARE]])


def related_in_tile(
    own: pa.Table,
    theirs: pa.Table,
    measures: Sequence[str],
    min_support: int,
    k: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each entity's top ``k`` related entities, ranked by the first measure.

    If ``k`` is None, yield all related entities with a higher id instead.
    """
    comparison = _TileComparison(own, theirs)
    for chunk in comparison.chunks(measures):
        score_keys = chunk.levels(SimilaritySetting(measures[0], min_support))
        query_ids = comparison.askers[chunk.first : chunk.first + len(score_keys)]
        is_higher = query_ids[:, None] < comparison.others
        pairs = (
            np.nonzero(score_keys * is_higher)
            if k is None
            else _top_k_per_row(score_keys, k)
        )
        ids = {"entity": query_ids[pairs[0]], "other": comparison.others[pairs[1]]}
        scores = {name: chunk.scores[name][pairs] for name in measures}
        yield pa.record_batch(
            {**ids, "n_shared": chunk.n_shared[pairs].astype(np.int64), **scores}
        )


def neighbors_in_tile(
    own: pa.Table, theirs: pa.Table, settings: Sequence[SimilaritySetting], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` related raters of each target's context, per setting."""
    neighbors = _iter_neighbors(own, theirs, settings, k)
    for setting_idx, entity, context, target_idx, other, rating, score in neighbors:
        keys = {
            "setting": np.full(len(target_idx), setting_idx, np.int32),
            "entity": entity[target_idx],
        }
        values = {
            "context": context[target_idx],
            "other": other,
            "rating": rating,
            "score": score,
        }
        yield pa.record_batch(keys | values)


def sum_scores_in_tile(
    own: pa.Table, theirs: pa.Table, setting: SimilaritySetting
) -> Iterator[pa.RecordBatch]:
    """Yield the ``summed`` scores of the ``n`` related raters of each target's context.

    Each ``other`` represents ``count`` raters.
    """
    others, counts = _columns(theirs, "other", "count")
    for _, entity, context, target_idx, other, _, score in _iter_neighbors(
        own, theirs, [setting], None
    ):
        count = counts[np.searchsorted(others, other)]
        score_sums = np.bincount(target_idx, score * count, len(entity)).astype(float)
        n_raters = np.bincount(target_idx, count, len(entity)).astype(np.int64)
        yield pa.record_batch(
            {"entity": entity, "context": context, "summed": score_sums, "n": n_raters}
        )


def top_n_in_tile(
    own: pa.Table, theirs: pa.Table, setting: SimilaritySetting, n: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each entity's top ``n`` unrated candidates, scored by their ``k`` nearest raters.

    In addition to ratings, ``own`` holds each entity's ``mean``, and ``theirs`` holds all raters
    of each candidate ``target``, with their ``deviation`` for that target.
    """
    comparison, (_, means) = _TileComparison(own, theirs), _columns(
        own, "entity", "mean"
    )
    target, rater, deviation = _columns(theirs, "target", "other", "deviation")
    candidates = np.unique(target)
    rater = np.searchsorted(comparison.others, rater)
    entity, context = _columns(own, "entity", "context")
    query_idx = np.searchsorted(comparison.askers, entity)
    for chunk in comparison.chunks([setting.measure], len(candidates)):
        score_keys = chunk.levels(setting)
        scores = chunk.scores[setting.measure]
        query_slice = slice(chunk.first, chunk.first + len(score_keys))
        rows = slice(*np.searchsorted(query_idx, [query_slice.start, query_slice.stop]))
        is_rated = (
            _to_dense_matrix(
                query_idx[rows] - chunk.first,
                context[rows],
                1,
                len(score_keys),
                candidates,
            )
            > 0
        )
        row_idx, col_idx = np.nonzero(~is_rated)
        sums = np.zeros((2, *is_rated.shape))
        for batch, batch_pos, entry_idx in _top_k_raters(
            score_keys, row_idx, candidates[col_idx], target, rater, k
        ):
            weights = scores[row_idx[batch[batch_pos]], rater[entry_idx]]
            for total, values in zip(sums, (weights * deviation[entry_idx], weights)):
                total[row_idx[batch], col_idx[batch]] = np.bincount(
                    batch_pos, values, len(batch)
                )
        yield _top_n_estimates(
            comparison.askers[query_slice],
            candidates,
            means[query_slice, None],
            sums,
            is_rated,
            n,
        )


def top_n_by_own_ratings(
    own: pa.Table, theirs: pa.Table, n: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each entity's top ``n`` unrated targets, using its ``k`` most similar rated contexts.

    ``own`` holds each rating's ``deviation`` from the context mean. ``theirs`` holds the ``mean``
    of each ``target`` and its ``sim`` to each related context; self-similarity is infinite.
    """
    query_ids, (candidates, means) = np.unique(own["entity"]), _columns(
        theirs, "target", "mean"
    )
    entity, rated_context, deviation = _columns(own, "entity", "context", "deviation")
    context, target, sim = _columns(theirs, "context", "target", "sim")
    query_idx = np.searchsorted(query_ids, entity)
    target = np.searchsorted(candidates, target)
    chunk_size = _CELLS_PER_CHUNK // (len(candidates) + len(context) // 100 + 1) + 1
    for start in range(0, len(query_ids) if len(candidates) else 0, chunk_size):
        rows = np.arange(*np.searchsorted(query_idx, [start, start + chunk_size]))
        own_idx, entry_idx = arrays.join_sorted(rated_context[rows], context)
        cell_idx = (query_idx[rows[own_idx]] - start) * len(candidates) + target[
            entry_idx
        ]
        is_neighbor = arrays.top_k_mask(
            cell_idx,
            [arrays.descending_score_key(sim[entry_idx]), context[entry_idx]],
            k,
        )
        weights = np.where(is_neighbor, sim[entry_idx], 0)
        chunk_query_ids = query_ids[start : start + chunk_size]
        sums = np.zeros((2, len(chunk_query_ids), len(candidates)))
        np.add.at(
            sums[0].ravel(),
            cell_idx,
            np.nan_to_num(weights, posinf=0) * deviation[rows[own_idx]],
        )
        np.add.at(sums[1].ravel(), cell_idx, weights)
        yield _top_n_estimates(
            chunk_query_ids, candidates, means, sums, np.isinf(sums[1]), n
        )


def _iter_neighbors(
    own: pa.Table,
    theirs: pa.Table,
    settings: Sequence[SimilaritySetting],
    k: int | None,
) -> Iterator[tuple]:
    """Yield the neighbors of each batch of targets, per setting.

    Each tuple holds the setting index, the targets' entities and contexts, and then each
    neighbor's target index, id, rating and score.
    """
    comparison = _TileComparison(own, theirs)
    entity, target_contexts = _columns(
        own.filter(own["rating"].is_null()), "entity", "context"
    )
    query_idx, (context, rater, rating) = (
        np.searchsorted(comparison.askers, entity),
        comparison.raters,
    )
    for chunk in comparison.chunks({setting.measure for setting in settings}):
        rows = np.arange(
            *np.searchsorted(
                query_idx, [chunk.first, chunk.first + len(chunk.n_shared)]
            )
        )
        row_idx = query_idx[rows] - chunk.first
        for setting_idx, setting in enumerate(settings):
            score_keys = chunk.levels(setting)
            scores = chunk.scores[setting.measure]
            for batch, batch_pos, entry_idx in _top_k_raters(
                score_keys, row_idx, target_contexts[rows], context, rater, k
            ):
                neighbors = comparison.others[rater[entry_idx]], rating[entry_idx]
                score = scores[row_idx[batch[batch_pos]], rater[entry_idx]]
                yield setting_idx, entity[rows[batch]], target_contexts[
                    rows[batch]
                ], batch_pos, *neighbors, score


def _top_k_raters(
    score_keys: np.ndarray,
    row_idx: np.ndarray,
    target_contexts: np.ndarray,
    contexts: np.ndarray,
    raters: np.ndarray,
    k: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select the top ``k`` related raters per target, given as a ``score_keys`` row and a context.

    Targets are batched by similar rater count. Yields each batch's target indices and, for each
    selected rater, its target's position in the batch and its index in the sorted ``contexts``.
    """
    starts = np.searchsorted(contexts, target_contexts)
    lengths = np.searchsorted(contexts, target_contexts, side="right") - starts
    size_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(size_buckets[lengths > 0]):
        target_idx = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(lengths[target_idx].max())
        for batch in np.array_split(
            target_idx,
            min(
                len(target_idx) * len(offsets) // _CELLS_PER_CHUNK + 1, len(target_idx)
            ),
        ):
            col_idx = raters.take(starts[batch, None] + offsets, mode="clip")
            candidate_keys = score_keys[row_idx[batch, None], col_idx] * (
                offsets < lengths[batch, None]
            )
            batch_pos, top_offsets = _top_k_per_row(candidate_keys, k or len(offsets))
            yield batch, batch_pos, starts[batch[batch_pos]] + top_offsets


def _top_k_per_row(score_keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each row's top ``k`` positive keys; leftmost wins ties."""
    width = score_keys.shape[1]
    if width <= k:
        return np.nonzero(score_keys)
    top_keys = np.partition(
        score_keys * width + np.arange(width)[::-1], width - k, axis=1
    )[:, width - k :]
    row_idx, positions = np.nonzero(top_keys >= width)
    return row_idx, width - 1 - top_keys[row_idx, positions] % width


def _top_n_estimates(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    means: np.ndarray,
    sums: np.ndarray,
    is_rated: np.ndarray,
    n: int,
) -> pa.RecordBatch:
    """Return each entity's top ``n`` estimates from the sums of weighted deviations and weights.

    An entity's count of predictable candidates is set on its first row and is 0 on the rest.
    """
    mean_deviation = np.divide(*sums, out=np.zeros(is_rated.shape), where=sums[1] > 0)
    estimates = np.clip(means + mean_deviation, LOWEST_RATING, HIGHEST_RATING)
    row_idx, col_idx = _top_k_per_row(
        np.rint(estimates * SCORE_SCALE).astype(np.int64) * ~is_rated, n
    )
    n_predictable = ((sums[1] > 0) & ~is_rated).sum(axis=1)[row_idx] * (
        np.diff(row_idx, prepend=-1) > 0
    )
    columns = [
        query_ids[row_idx],
        candidates[col_idx],
        estimates[row_idx, col_idx],
        n_predictable,
    ]
    return pa.record_batch(columns, ["entity", "context", "estimate", "n_predictable"])


def _compute_measure(name: str, sums: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    terms, formula = MEASURES[name]
    totals = [
        sum(coeff * sums[powers] for powers, coeff in _POLYNOMIALS[term].items())
        for term in terms
    ]
    with np.errstate(invalid="ignore", divide="ignore"):
        return formula(sums[0, 0], *totals)


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as arrays, dropping rows with nulls and sorting by the first two."""
    non_null = (
        table.select(names)
        .drop_null()
        .sort_by([(name, "ascending") for name in names[:2]])
    )
    return [column.to_numpy() for column in non_null.columns]


def _to_dense_matrix(
    row_idx: np.ndarray,
    contexts: np.ndarray,
    values: np.ndarray,
    n_rows: int,
    selected_contexts: np.ndarray,
) -> np.ndarray:
    """Pivot the values into a matrix with one column per selected context, 0 where missing."""
    matrix = np.zeros((n_rows, len(selected_contexts)))
    mask = np.isin(contexts, selected_contexts)
    values = np.broadcast_to(values, mask.shape)
    matrix[row_idx[mask], np.searchsorted(selected_contexts, contexts[mask])] = values[
        mask
    ]
    return matrix

"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor 2003).

Each block of candidates is sorted once per dimension. A query scans the lists in descending order
for its positive components and ascending order for its negative ones, scoring every candidate it
encounters. The values at the current depth give an upper bound on the score of all unseen
candidates, and the query stops once that bound falls below its k-th best score. Queries are
batched so that they share each scan step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelward.llm.vectors import all_finite, to_padded_matrix
from reelward.operators.joins import MAX_TASKS, explode_range, split_count
from reelward.operators.ranking import top_k_per_group
from reelward.sources.workspace import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 4_096
# Scores outside the int64 range are clamped to these limits.
_NO_SCORE = np.iinfo(np.int64).min
_TOO_HIGH = np.iinfo(np.int64).max


def quantize(vector_col: str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component, or return null if any is null or non-finite.

    The results are doubles, which represent them exactly even beyond the int64 range.
    """

    def quantize_value(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.when(all_finite(vector_col), F.transform(vector_col, quantize_value))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = 32_768,
    queries_per_batch: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` candidates by integer inner product.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, with all candidates if there are fewer than ``k``. Ties are broken by
    ascending id. A candidate with the same id as the query is excluded.

    Rows with a null id or vector are ignored. Shorter vectors are zero-padded. Duplicate query ids
    are searched once, using the smallest vector, and duplicate candidate ids are returned once,
    with the highest score. Other columns are ignored.

    Vectors may have any length and may store their integers as doubles. The search fails only if
    a top-k score reaches or exceeds the int64 limits.
    """
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    n_blocks = split_count(candidates, candidates.count(), candidates_per_block)
    n_batches = max(math.ceil(queries.count() / queries_per_batch), 1)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        dtype = (
            "array<double>"
            if ("vector", "array<double>") in df.dtypes
            else "array<long>"
        )
        return (
            df.selectExpr(
                "bigint(vec_id) AS vec_id", f"cast(vector AS {dtype}) AS vector"
            )
            .withColumn(bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets))
            .withColumn(replica_col, explode_range(F.lit(n_replicas)))
            .repartition(min(n_blocks * n_batches, MAX_TASKS), "block", "batch")
            .groupBy("block", "batch")
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table.drop_null(), candidate_table.drop_null().sort_by("vec_id"), k
        )

    matches = (
        bucket_and_replicate(queries, "batch", n_batches, "block", n_blocks)
        .cogroup(
            bucket_and_replicate(candidates, "block", n_blocks, "batch", n_batches)
        )
        .applyInArrow(lambda left, right: search(left, right), _MATCH_SCHEMA)
    )
    top_k = top_k_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    error_message = F.format_string(
        "the score of vectors %d and %d leaves 64 bits", "query_id", "vec_id"
    )
    in_range = F.col("score").between(_NO_SCORE + 1, _TOO_HIGH - 1)
    score = (
        F.when(in_range, F.col("score"))
        .otherwise(F.raise_error(error_message))
        .alias("score")
    )
    return top_k.select("query_id", F.col("rank_no").alias("rank"), "vec_id", score)


class SortedLists:
    """A block of candidates, sorted along every dimension. ``n_scored`` counts the pairs scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors, axis=0).astype(np.int32)
        self.n_scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, candidate ids and scores of each query's top ``k`` matches."""
        top_k = (np.empty(0, np.int64),) * 3
        kth_scores = np.full(len(queries), _NO_SCORE)
        active = np.arange(len(queries))
        is_seen = np.zeros(len(self._ids), bool)
        for start, depth in self._steps():
            is_scanned = np.zeros_like(is_seen)
            is_scanned[
                self._ascending[::-1][start:depth, (queries[active] >= 0).any(axis=0)]
            ] = True
            is_scanned[
                self._ascending[start:depth, (queries[active] < 0).any(axis=0)]
            ] = True
            new_rows = np.flatnonzero(is_scanned & ~is_seen)
            is_seen |= is_scanned
            for offset in range(0, len(new_rows), _CANDIDATE_BATCH_SIZE):
                rows = new_rows[offset : offset + _CANDIDATE_BATCH_SIZE]
                scores = _inner_products(queries[active], self._vectors[rows])
                self.n_scored += scores.size
                query_idx, row_idx = np.nonzero(scores >= kth_scores[active, None])
                matches = np.array(
                    [
                        active[query_idx],
                        self._ids[rows[row_idx]],
                        scores[query_idx, row_idx],
                    ]
                )
                matches = matches[:, ids[matches[0]] != matches[1]]
                top_k, ranks = _top_k_per_query(*np.hstack([top_k, matches]), k)
                kth_scores[top_k[0][ranks == k - 1]] = top_k[2][ranks == k - 1]
            # An unseen candidate that ties the k-th score could still win the tie-break on id.
            active = active[self._bound(queries[active], depth) >= kth_scores[active]]
            if not len(active) or is_seen.all():
                break
        return top_k

    def _steps(self) -> Iterator[tuple[int, int]]:
        """Yield depth ranges that grow by 50%, so a scan overshoots by at most that much."""
        start = 0
        while start < len(self._ids):
            depth = min(start + start // 2 + 1, len(self._ids))
            yield start, depth
            start = depth

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's score upper bound, rounded up, for candidates unseen at ``depth``."""
        dimensions = np.arange(self._vectors.shape[1])
        highs = self._vectors[self._ascending[-depth], dimensions]
        lows = self._vectors[self._ascending[depth - 1], dimensions]
        terms = queries * np.where(queries >= 0, highs, lows).astype(np.float64)
        return np.maximum(
            terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1), _NO_SCORE
        )


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    def to_matrix(table: pa.Table, width: int) -> np.ndarray:
        column = table["vector"].combine_chunks()
        return to_padded_matrix(column, column.type.value_type.to_pandas_dtype(), width)

    queries = to_matrix(query_table, 1)
    vectors = to_matrix(candidate_table, queries.shape[1])
    index = SortedLists(
        candidate_table["vec_id"].to_numpy(), vectors[:, : queries.shape[1]]
    )
    query_ids = query_table["vec_id"].to_numpy()
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
        ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        query_idx, candidate_ids, scores = index.search(
            ids, queries[start : start + _QUERY_BATCH_SIZE], k
        )
        matches.append(np.array([ids[query_idx], candidate_ids, scores]))
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return each query's top ``k`` matches, deduplicated by id, and their zero-based ranks."""
    # Sort descending with bitwise NOT, because negation overflows at the int64 minimum.
    order = np.lexsort((~scores, ids, query_idx))
    order = order[
        (np.diff(query_idx[order], prepend=-1) != 0)
        | (np.diff(ids[order], prepend=0) != 0)
    ]
    order = order[np.lexsort((~scores[order], query_idx[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_idx = order[ranks < k]
    return (query_idx[top_idx], ids[top_idx], scores[top_idx]), ranks[ranks < k]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, clamped to the int64 range.

    Uses a float64 fast path when no sum can exceed 53 bits. Otherwise uses int64, falling back to
    Python integers for pairs that could overflow.
    """
    queries_f64 = np.asarray(queries, np.float64)
    vectors_f64 = np.asarray(vectors, np.float64).T
    if np.abs(queries_f64).sum(axis=1).max() * np.abs(vectors_f64).max() < 2.0**53:
        return (queries_f64 @ vectors_f64).astype(np.int64)
    with np.errstate(invalid="ignore"):
        scores = queries.astype(np.int64) @ vectors.T.astype(np.int64)
    may_overflow = np.abs(queries_f64) @ np.abs(vectors_f64) >= 2.0**62
    to_python_int = np.frompyfunc(int, 1, 1)
    for query_idx in np.flatnonzero(may_overflow.any(axis=1)):
        exact = to_python_int(vectors[may_overflow[query_idx]]) @ to_python_int(
            queries[query_idx]
        )
        scores[query_idx, may_overflow[query_idx]] = np.clip(
            exact, _NO_SCORE, _TOO_HIGH
        )
    return scores

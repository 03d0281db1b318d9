"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a fixed set of reference points (pivots) in nearly the same order by distance
(Chavez, Figueroa and Navarro 2008). Each vector is represented by its nearest pivots, nearest
first, and added to the posting lists of the first few (Amato and Savino 2008). Pairs that share a
posting list and enough pivots become candidates and are verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import to_columns
from reelward.llm.batches import apply_arrow_udf
from reelward.llm.components import connected_components, label_components
from reelward.llm.tiles import Tile, map_tiles
from reelward.llm.vectors import all_finite, to_padded_matrix
from reelward.sources.workspace import ScratchSpace

# Drop a pivot whose cosine similarity to an earlier one exceeds this. Otherwise a large cluster of
# near-duplicates would contribute many pivots, and its members would rank them by noise alone.
_PIVOT_SPACING = 0.8
_PIVOTS_PER_SQRT_ROWS = 4
_BLOCK_ROWS = 256

# Batch row indices for the left and right sides of a tile, and a mask of the candidate pairs.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PivotIndexConfig:
    """Index settings. Raising ``n_lists`` or lowering ``min_shared`` increases recall and cost.

    Pivots are sampled from the vectors. The sample size grows with the square root of the vector
    count, up to ``max_pivots``. Every vector is indexed.
    """

    max_pivots: int = 16_384
    n_nearest: int = 16
    n_lists: int = 6
    min_shared: int = 6
    strip_rows: int = 1_024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns ``vec_id``, ``n_links`` (direct neighbors), ``component_id`` (the smallest id in the
    connected component) and ``kept`` for each row. Every edge has a similarity of at least
    ``min_cosine`` in double precision.

    A row is kept with no edges if its id, label or vector is null, or its vector is empty, zero or
    has a null or non-finite element. Vectors of different lengths are not compared. A duplicate
    row counts as an additional copy, and an id with several vectors gets the edges of all of them.
    Other columns are ignored.
    """
    is_valid = (
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & all_finite("embedding")
        & F.exists("embedding", lambda value: value != 0)
    )
    fingerprint = F.expr(
        "struct(xxhash64(label, embedding) high, hash(label, embedding) low)"
    )
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    df = df.withColumn("fingerprint", F.when(is_valid, fingerprint))
    with ScratchSpace(embeddings.sparkSession) as scratch:
        # Deduplicate identical vectors before the search, keeping their count.
        agg_exprs = to_columns(
            "min(vec_id) node", "count(*) n_copies", "first(embedding) embedding"
        )
        points = scratch.hold(
            df.dropna().groupBy("fingerprint", "label").agg(*agg_exprs)
        )
        edges = scratch.hold(_find_similarity_edges(points, min_cosine, index, scratch))
        assignments = (
            points.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n")), "node", "left"
            )
            .join(connected_components(edges.select("node", "other")), "node", "left")
            .selectExpr(
                "fingerprint",
                "coalesce(n, 0) + n_copies - 1 AS n_links",
                "coalesce(component, node) AS component",
            )
        )
        return scratch.result(
            df.join(assignments, "fingerprint", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
                "coalesce(vec_id = component, true) AS kept",
            )
        )


def choose_pivots(points: DataFrame, max_pivots: int) -> np.ndarray:
    """Select well-separated unit vectors from a hash sample of at most ``max_pivots`` points."""
    n_sampled = min(
        math.ceil(_PIVOTS_PER_SQRT_ROWS * math.sqrt(points.count())), max_pivots
    )
    sample = points.orderBy(F.xxhash64("node")).limit(n_sampled).select("embedding")
    pivots = _normalize_rows(
        to_padded_matrix(sample.toArrow()["embedding"].combine_chunks())
    )
    is_selected = np.zeros(len(pivots), bool)
    for start in range(0, len(pivots), _BLOCK_ROWS):
        is_near = pivots[start : start + _BLOCK_ROWS] @ pivots.T > _PIVOT_SPACING
        for pivot_idx, neighbor_mask in enumerate(is_near, start):
            is_selected[pivot_idx] = not (neighbor_mask & is_selected).any()
    return pivots[is_selected].astype(np.float32)


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of each vector's ``n_nearest`` nearest pivots, nearest first."""
    n_dims = min(vectors.shape[1], pivots.shape[1])
    vectors = _normalize_rows(vectors)[:, :n_dims].astype(np.float32)
    nearest = np.empty((len(vectors), n_nearest), np.int32)
    for start in range(0, len(vectors), _BLOCK_ROWS):
        distances = -(vectors[start : start + _BLOCK_ROWS] @ pivots[:, :n_dims].T)
        top_idx = np.argpartition(distances, n_nearest - 1)[:, :n_nearest]
        order = np.argsort(np.take_along_axis(distances, top_idx, 1), kind="stable")
        nearest[start : start + _BLOCK_ROWS] = np.take_along_axis(top_idx, order, 1)
    return nearest


def _find_similarity_edges(
    points: DataFrame, min_cosine: float, index: PivotIndexConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return per-tile ``n_links`` for each matched ``node``, and an ``other`` in its component."""
    pivots = points.sparkSession.sparkContext.broadcast(
        choose_pivots(points, index.max_pivots)
    )
    n_nearest = min(index.n_nearest, len(pivots.value))
    index = replace(index, min_shared=min(index.min_shared, n_nearest))

    def assign_pivots(vectors: pa.Array) -> pa.Array:
        nearest = find_nearest_pivots(
            to_padded_matrix(vectors), pivots.value, n_nearest
        )
        pivot_lists = pa.FixedSizeListArray.from_arrays(nearest.ravel(), n_nearest)
        return pivot_lists.cast(pa.list_(pa.int32()))

    blocking_key = F.xxhash64("label", F.size("embedding")).alias("block")
    nearest = apply_arrow_udf(assign_pivots, "array<int>", "embedding").alias("nearest")
    postings = (
        scratch.hold(points.select("node", blocking_key, nearest))
        .withColumn("pivot", F.explode(F.slice("nearest", 1, index.n_lists)))
        .select(F.xxhash64("block", "pivot").alias("group"), "pivot", "node", "nearest")
    )

    def retrieve_candidates(
        batch: pa.RecordBatch, tiles: Iterator[Tile]
    ) -> pa.RecordBatch:
        is_candidate = np.zeros(len(batch), bool)
        for left, right, _ in _generate_candidates(batch, tiles, index):
            is_candidate[left] = is_candidate[right] = True
        return batch.select(["group", "pivot", "node", "nearest"]).filter(
            pa.array(is_candidate)
        )

    def verify_batch(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> pa.RecordBatch:
        return _verify_candidates(
            batch, _generate_candidates(batch, tiles, index), min_cosine
        )

    # Search the posting lists without the vectors, then join the vectors to the candidates only.
    retrieved = map_tiles(
        _with_strip_counts(postings, index, scratch),
        retrieve_candidates,
        postings.schema.toDDL(),
    )
    candidates = _with_strip_counts(scratch.hold(retrieved.distinct()), index, scratch)
    vectors = points.select("node", "n_copies", "embedding", blocking_key)
    candidate_vectors = candidates.join(vectors, "node").filter(
        "group = xxhash64(block, pivot)"
    )
    return map_tiles(
        candidate_vectors, verify_batch, "node long, other long, n_links long"
    )


def _with_strip_counts(
    postings: DataFrame, index: PivotIndexConfig, scratch: ScratchSpace
) -> DataFrame:
    """Add the number of strips that each posting list is split into."""
    strip_counts = scratch.hold(
        postings.groupBy("group")
        .agg(F.ceil(F.count("*") / index.strip_rows).alias("n_open"))
        .filter("n_open > 1")
    )
    with_counts = postings.join(strip_counts, "group", "left").fillna({"n_open": 1})
    return with_counts.selectExpr("*", "false AS settled", "0 AS n_settled")


def _generate_candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], index: PivotIndexConfig
) -> Iterator[_Candidates]:
    """Yield each tile's pairs that share enough pivots but no lower-numbered posting list."""
    nearest = to_padded_matrix(batch["nearest"], np.int32)
    pivots = batch["pivot"].to_numpy()
    indexed_pivots = nearest[:, : index.n_lists]
    lower_pivots = np.where(indexed_pivots < pivots[:, None], indexed_pivots, -1)
    for left, right in tiles:
        is_candidate = (
            _count_shared_pivots(nearest[left], nearest[right]) >= index.min_shared
        )
        if (
            is_candidate := np.triu(is_candidate, 1) if left is right else is_candidate
        ).any():
            is_candidate &= (
                _count_shared_pivots(lower_pivots[left], indexed_pivots[right]) == 0
            )
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            yield left[row_mask], right[col_mask], is_candidate[row_mask][:, col_mask]


def _verify_candidates(
    batch: pa.RecordBatch, candidates: Iterator[_Candidates], min_cosine: float
) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    n_copies = batch["n_copies"].to_numpy()
    vectors = _normalize_rows(to_padded_matrix(batch["embedding"]))
    n_links = np.zeros(len(batch), np.int64)
    component_ids = nodes.copy()
    for left, right, is_candidate in candidates:
        is_edge = is_candidate & (vectors[left] @ vectors[right].T >= min_cosine)
        n_links[left] += is_edge @ n_copies[right]
        n_links[right] += n_copies[left] @ is_edge
        rows, (left_idx, right_idx) = np.append(left, right), np.nonzero(is_edge)
        ids, inverse = np.unique(nodes[rows], return_inverse=True)
        labels = label_components(
            len(ids), inverse[left_idx], inverse[len(left) + right_idx]
        )
        component_ids[rows] = ids[labels[inverse]]
    edges = pa.record_batch(
        [nodes, component_ids, n_links], ["node", "other", "n_links"]
    )
    return edges.filter(pa.array(n_links > 0))


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows from ``left`` and ``right``."""
    pivots, inverse = np.unique(np.append(left, right), return_inverse=True)
    incidence = np.zeros((len(pivots), len(right)), np.uint8)
    incidence[inverse[left.size :].reshape(right.shape).T, np.arange(len(right))] = 1
    return sum(
        incidence[pivot_idx] for pivot_idx in inverse[: left.size].reshape(left.shape).T
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Prescaling by a power of two is exact and prevents overflow or underflow in the norm.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

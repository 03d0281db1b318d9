"""Pairwise comparison within groups of any size, using tasks of bounded size.

Each group is hash-partitioned into strips, and each pair of strips forms a tile that one task
compares in memory. Tiles emit results per member, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.llm.batches import apply_arrow_udf, map_groups
from reelward.llm.components import EDGE_SCHEMA, connected_components
from reelward.sources.workspace import ScratchSpace

# Batch row indices for the two sides of a tile. Diagonal tiles use the same array for both.
Tile = tuple[np.ndarray, np.ndarray]
TileFunc = Callable[[pa.RecordBatch, Iterator[Tile]], pa.RecordBatch]
# Takes member payloads and returns a function that compares one member with many, by index.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def map_tiles(members: DataFrame, tile_func: TileFunc, schema: str) -> DataFrame:
    """Apply ``tile_func`` to batches of tiles that cover each pair in a ``group`` once.

    Pairs of ``settled`` members are skipped. Settled members are hashed by ``node`` into the
    group's ``n_settled`` strips, and the rest into its ``n_open`` strips.
    """
    tiling_cols = ["settled", "n_open", "n_settled"]
    strip = "if(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))"
    partner = "explode(sequence(0L, n_open + if(settled, 0, n_settled) - 1))"
    tiled = (
        members.selectExpr("*", f"{strip} AS strip", f"{partner} AS partner")
        .selectExpr(
            "*", "least(strip, partner) AS low", "greatest(strip, partner) AS high"
        )
        .drop("partner", *tiling_cols)
    )

    def apply_to_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        return tile_func(batch, _iter_tiles(batch, offsets))

    return map_groups(tiled, ["group", "low", "high"], apply_to_batch, schema)


def components_within_groups(
    members: DataFrame, matcher: Matcher, strip_bytes: int
) -> DataFrame:
    """Return the connected components of all matching pairs of members that share a group.

    Each member has a ``node``, its ``groups``, a ``payload`` for the matcher, and a ``leader``: its
    most likely match. Members that match the same leader are already connected and are not
    compared with each other, so a large group of near-duplicates takes linear time.
    All other pairs are compared.
    """

    def matches_leader(payloads: pa.Array, leader_payloads: pa.Array) -> pa.Array:
        leader_payloads = leader_payloads.dictionary_encode()
        matches = matcher(pa.concat_arrays([payloads, leader_payloads.dictionary]))
        indices = len(payloads) + leader_payloads.indices.to_numpy()
        return pa.array(
            [matches(row, indices[row : row + 1])[0] for row in range(len(payloads))]
        )

    def find_edges(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> pa.RecordBatch:
        return _find_spanning_edges(
            batch["label"].to_numpy(), tiles, matcher(batch["payload"])
        )

    with ScratchSpace(members.sparkSession) as scratch:
        leaders = members.selectExpr("node AS leader", "payload AS lead")
        labelled = scratch.hold(
            members.join(leaders, "leader")
            .withColumn(
                "follows", apply_arrow_udf(matches_leader, "boolean", "payload", "lead")
            )
            .selectExpr(
                "node", "if(follows, leader, node) AS label", "groups", "payload"
            )
            .withColumn("n_bytes", F.octet_length("payload"))
        )
        memberships = labelled.withColumn("group", F.explode("groups")).drop("groups")
        unresolved_groups = scratch.hold(
            _find_unresolved_groups(memberships, strip_bytes)
        )
        candidates = memberships.join(unresolved_groups, "group").selectExpr(
            "group",
            "node",
            "label",
            "payload",
            "n_settled > 0 AND label = main_label AS settled",
            "n_open",
            "n_settled",
        )
        edges = map_tiles(candidates, find_edges, EDGE_SCHEMA)
        return connected_components(edges.union(labelled.select("node", "label")))


def _find_unresolved_groups(memberships: DataFrame, strip_bytes: int) -> DataFrame:
    """Count the strips of each multi-label group. Only large groups split out their main label."""
    return (
        memberships.groupBy("group", "label")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .groupBy("group")
        .agg(
            F.max_by("label", "n_bytes").alias("main_label"),
            F.max("n_bytes").alias("main_bytes"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .filter("main_bytes < n_bytes")
        .selectExpr(
            "group",
            "main_label",
            f"ceil((n_bytes - main_bytes) / {strip_bytes}) AS n_open",
            f"if(n_bytes > {strip_bytes}, ceil(main_bytes / {strip_bytes}), 0) AS n_settled",
        )
    )


def _iter_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Tile]:
    strips, lows, highs = (batch[name].to_numpy() for name in ("strip", "low", "high"))
    for start, end in pairwise(offsets.tolist()):
        rows = np.arange(start, end)
        if lows[start] == highs[start]:
            yield rows, rows
        else:
            is_low = strips[start:end] == lows[start]
            yield rows[is_low], rows[~is_low]


def _find_spanning_edges(
    labels: np.ndarray,
    tiles: Iterator[Tile],
    matches: Callable[[int, np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Return label edges that connect all matching pairs, skipping already connected pairs."""
    roots = labels.copy()
    for left, right in tiles:
        rows = left if left is right else np.concatenate([left, right])
        for n_visited, row in enumerate(left.tolist(), 1):
            candidates = right[n_visited:] if left is right else right
            candidates = candidates[roots[candidates] != roots[row]]
            if len(candidates) and len(matched := candidates[matches(row, candidates)]):
                to_merge = np.append(roots[matched], roots[row])
                roots[rows[np.isin(roots[rows], to_merge, kind="sort")]] = (
                    to_merge.min()
                )
    changed = roots != labels
    return pa.record_batch([labels[changed], roots[changed]], ["node", "other"])

"""Compute connected components from an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.sources.workspace import ScratchSpace

EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to an ``other`` with its smallest reachable node, ``component``.

    Each iteration partitions edges by their larger endpoint, contracts each local component to a
    star around its smallest node, and then applies one pointer-jumping step. The center of a large
    star is the smaller endpoint of its edges, so they do not skew into a single task. Stars
    converge in one or two iterations, and chains in about log(length).
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        previous_dfs = []
        while True:
            by_node = edges.repartition("node").sortWithinPartitions("node")
            edges = scratch.hold(by_node.mapInArrow(_contract_edges, EDGE_SCHEMA))
            scratch.release(*previous_dfs)
            labels = scratch.hold(
                edges.union(edges.select("other", "other"))
                .groupBy("node")
                .agg(F.min("other").alias("component"), F.max("other").alias("highest"))
            )
            if not labels.filter("component != highest").count():
                return scratch.result(labels.drop("highest"))
            previous_dfs = [edges, labels]
            neighbor_labels = labels.selectExpr("node AS other", "component")
            edges = edges.join(neighbor_labels, "other").selectExpr(
                "node", "component AS other"
            )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges, sorted by node, into star graphs with the same components."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        endpoints = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        nodes, indices = np.unique(endpoints.ravel(), return_inverse=True)
        roots = nodes[label_components(len(nodes), *indices.reshape(2, -1))]
        star_edges = np.array([nodes, roots])[:, nodes != roots]
        # The last node may have more edges in the next batch.
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "other"])
    yield pa.record_batch(list(carryover), ["node", "other"])

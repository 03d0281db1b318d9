"""Audit the fixity of replicated web archives using Merkle trees (Merkle 1987).

The leaves of an archive's tree are its record hashes. Each internal node hashes, in order, its
children within a fixed range of byte offsets. The ranges are independent of content, so the trees
of two replicas stay aligned even when records are missing. Each site hashes its own copy once.
The audit compares the roots and descends only into mismatched subtrees, so shuffle volume scales
with the amount of corruption rather than the size of the collection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.llm.warc import read_records
from reelward.sources.workspace import ScratchSpace


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Merkle tree layout: bytes per level-1 node, fan-out of higher nodes, and root level.

    The defaults cover 2 GB. Nodes beyond that range attach to the root as extra children.
    """

    range_bytes: int = 1 << 16
    fan_out: int = 32
    height: int = 4


def audit_replicas(
    spark: SparkSession,
    primary_dir: str,
    replica_dir: str,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Report where the archives in ``replica_dir`` differ from those in ``primary_dir``.

    See ``locate_corruption`` for the output schema.
    """
    with ScratchSpace(spark) as scratch:
        trees = [
            build_merkle_trees(
                scratch.hold(read_records(spark, archive_dir, with_content=False)),
                config,
            )
            for archive_dir in (primary_dir, replica_dir)
        ]
        return locate_corruption(*map(scratch.hold, trees), config)


def build_merkle_trees(
    records: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Build a Merkle tree per archive from ``read_records`` output, which should be materialized.

    Each row is a ``node`` with its ``archive``, ``level``, ``parent`` and ``sha256``. Level 0 holds
    the records, keyed by offset, with ``length``, ``is_record`` and ``target_uri``. Records are
    not deduplicated, and those with a null archive, offset or hash are dropped.
    Save the result as a manifest to audit replicas against later.
    """
    leaves = records.dropna(subset=["archive", "offset", "sha256"]).selectExpr(
        "archive",
        "0 AS level",
        "offset AS node",
        (
            f"offset div {config.range_bytes} AS parent"
            if config.height > 1
            else "0L AS parent"
        ),
        "sha256",
        "length",
        "is_record",
        "target_uri",
    )
    # Shuffle once for all levels. Each archive is a single file, so its size is bounded.
    levels = [leaves]
    level_nodes = leaves.repartition("archive")
    for level in range(1, config.height + 1):
        children = (
            "array_sort(collect_list(concat(lpad(hex(node), 16, '0'), hex(sha256))))"
        )
        level_nodes = (
            level_nodes.groupBy("archive", F.col("parent").alias("node"))
            .agg(
                F.expr(
                    f"unhex(sha2('{level}:' || array_join({children}, ''), 256)) AS sha256"
                )
            )
            .withColumn("level", F.lit(level))
            .withColumn(
                "parent",
                F.expr(
                    f"node div {config.fan_out}" if level + 1 < config.height else "0L"
                ),
            )
        )
        levels.append(level_nodes)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def locate_corruption(
    primary: DataFrame,
    replica: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Diff two ``build_merkle_trees`` outputs, one row per mismatched ``archive`` and ``offset``.

    Each row has the ``length`` and ``target_uri`` at that offset, the ``primary_sha256`` and
    ``replica_sha256``, and a ``finding`` for the replica: ``changed`` (a different valid record),
    ``damaged`` (not a valid record), ``missing``, ``extra``, or ``moved`` (intact but at another
    offset). The finding is ``primary_damaged`` if the primary is corrupt. An archive missing from
    one side is reported record by record, and identical replicas produce no rows.
    """
    nodes = primary.withColumn("in_primary", F.lit(True)).unionByName(
        replica.withColumn("in_primary", F.lit(False))
    )
    with ScratchSpace(primary.sparkSession) as scratch:
        candidates = nodes.filter(f"level = {config.height}")
        for level in reversed(range(config.height)):
            parents = scratch.hold(
                _filter_mismatches(candidates).selectExpr("archive", "node AS parent")
            )
            children = nodes.filter(f"level = {level}")
            candidates = children.join(parents, ["archive", "parent"], "left_semi")
        return scratch.result(
            _classify_mismatches(scratch.hold(_filter_mismatches(candidates)))
        )


def _filter_mismatches(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose ``expected`` (primary) and ``found`` (replica) hashes differ."""
    details = F.struct("sha256", "length", "is_record", "target_uri")
    return (
        nodes.groupBy("archive", "node")
        .agg(
            F.max(F.when(F.col("in_primary"), details)).alias("expected"),
            F.max(F.when(~F.col("in_primary"), details)).alias("found"),
        )
        .filter("NOT expected.sha256 <=> found.sha256")
    )


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    """Classify each mismatch. Inserted or deleted bytes shift later records but leave them intact."""
    moved_hashes = leaves.select("archive", "expected.sha256").intersect(
        leaves.select("archive", "found.sha256")
    )
    for side in ("expected", "found"):
        moved_flags = moved_hashes.selectExpr(
            "archive", f"sha256 AS {side}_sha256", f"true AS {side}_moved"
        )
        keyed = leaves.withColumn(f"{side}_sha256", F.col(f"{side}.sha256"))
        leaves = keyed.join(moved_flags, ["archive", f"{side}_sha256"], "left")
    is_missing = "expected IS NOT NULL AND expected_moved IS NULL"
    is_new = "found IS NOT NULL AND found_moved IS NULL"
    return leaves.selectExpr(
        "archive",
        "node AS offset",
        "coalesce(expected.length, found.length) AS length",
        f"""CASE WHEN {is_new} AND NOT found.is_record THEN 'damaged'
                 WHEN {is_missing} AND NOT expected.is_record THEN 'primary_damaged'
                 WHEN {is_missing} AND {is_new} THEN 'changed'
                 WHEN {is_missing} THEN 'missing'
                 WHEN {is_new} THEN 'extra'
                 ELSE 'moved' END AS finding""",
        "coalesce(expected.target_uri, found.target_uri) AS target_uri",
        "lower(hex(expected_sha256)) AS primary_sha256",
        "lower(hex(found_sha256)) AS replica_sha256",
    )

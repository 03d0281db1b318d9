"""Block-partitioned joins between entities and the lists they read, without a row per match.

An entity reads the raters of every context it rated, or the ratings of every related entity. A
regular join would shuffle and aggregate dozens of rows per rating. Instead, each list is
compressed and sent once to every block of entities that reads it, and only the block's results
are returned to Spark. To limit replication, blocks are large, and entities with the same longest
list are co-located, since they tend to share other lists too.

The work per block is bounded. An entity that would exceed the bound, or that reads a list too long
for one row, is *heavy*. The caller handles heavy entities separately, using tiles or joins.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelward.functions.columns import to_columns
from reelward.operators.collaborative.kernels import shipping
from reelward.operators.joins import count_rows_per_key, task_count
from reelward.sources.workspace import materialize, materialize_compact

# Cap each group of co-located entities at this fraction of a block to keep blocks balanced.
_GROUP_SHARE = 1 / 16
# Approximate number of entries and reads per list-building task.
_ROWS_PER_GATHERING = 1_500_000
_READS_PER_TASK = 500_000


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. These do not affect results.

    Attributes:
        list_length: Maximum number of entries in a list.
        list_readers: Maximum number of entities that read one list.
        entity_work: Maximum number of entries read by one entity in a block.
        block_work: Approximate number of entries a block reads per step.
        few_entities: Maximum number of heavy entities handled by joins; above it, tiles are used.
        tile_rows: Approximate number of ratings on each side of a tile.
        block_values: Approximate number of values a whole block reads, across all entry fields.
        part_rows: Approximate number of ratings and targets per Slope One entity partition.
    """

    list_length: int = 5_000
    list_readers: int = 50_000
    entity_work: int = 500_000
    block_work: int = 500_000
    few_entities: int = 100
    tile_rows: int = 1_000_000
    block_values: int = 160_000_000
    part_rows: int = 4_000_000


class EntityBlocks:
    """Entities that read lists, partitioned into blocks with balanced workloads.

    ``reads`` has one row with ``entity`` and ``key`` per list an entity reads; a row with a null
    key matches no list but is still sent to the block. ``entries`` has one row with ``key`` per
    list entry. Both are scanned more than once and should be cheap to read. All columns must be
    numeric, and the integer columns of ``entries`` must not contain nulls.
    """

    def __init__(
        self, reads: DataFrame, entries: DataFrame, key: str, limits: TaskLimits
    ) -> None:
        self._reads = reads
        self._entries = entries
        self._key = key
        self._step_work = limits.block_work
        self.heavy_reads: DataFrame | None = None
        list_stats = count_rows_per_key(reads, entries, key).selectExpr(
            key,
            "n_left AS n_readers",
            "n_right AS length",
            f"n_left > {limits.list_readers} OR n_right > {limits.list_length} AS is_oversized",
        )
        list_stats = materialize(list_stats)
        self._n_reads, n_entries, total_work, n_oversized = list_stats.selectExpr(
            "zeroifnull(sum(n_readers))",
            "zeroifnull(sum(length))",
            "zeroifnull(sum(double(length) * n_readers) FILTER (WHERE NOT is_oversized))",
            "count_if(is_oversized)",
        ).first()
        self._fields = [name for name in entries.columns if name != key]
        self._n_blocks = task_count(
            reads, total_work * len(self._fields), limits.block_values
        )
        self._n_gatherings = task_count(
            reads, self._n_reads + n_entries, _ROWS_PER_GATHERING
        )
        if n_oversized or n_entries > limits.entity_work:
            max_group_work = max(_GROUP_SHARE * total_work / self._n_blocks, 1)
            self._place(list_stats, n_oversized > 0, limits.entity_work, max_group_work)
        else:
            self._reads = reads.selectExpr("*", self._block_of("entity"))

    def run(
        self,
        kernel: shipping.Kernel,
        schema: str,
        unused_columns: Collection[str] = (),
        only_higher: bool = False,
    ) -> DataFrame:
        """Apply the kernel to each batch of entities' reads, with one row of arrays per list.

        ``unused_columns`` are dropped from reads and entries before the shuffle. With
        ``only_higher``, an entry is sent only if its first field, an id, exceeds the id of at
        least one entity that reads it in the block.
        """
        key = self._key
        reads = self._reads.drop(*unused_columns)
        fields = [name for name in self._fields if name not in unused_columns]
        lists = self._entries.selectExpr(
            key, *[f"array({name}) AS {name}" for name in fields]
        )
        gather_lists = partial(
            shipping.gather_lists, names=lists.columns, only_higher=only_higher
        )
        list_payloads = _copartition_by_key(
            reads.select(key, "block", *(["entity"] if only_higher else [])).dropna(
                subset=key
            ),
            self._entries.select(key, *fields),
            key,
            self._n_gatherings,
            partial(shipping.send_rows, is_list=False),
        ).mapInArrow(gather_lists, shipping.PAYLOAD_SCHEMA)
        run_block = partial(
            shipping.run_block,
            kernel=kernel,
            of_reads=to_arrow_schema(reads.drop("block").schema),
            of_lists=to_arrow_schema(lists.schema),
            step_work=self._step_work,
        )
        return (
            reads.mapInArrow(shipping.send_reads, shipping.PAYLOAD_SCHEMA)
            .union(list_payloads)
            .repartitionById(self._n_blocks, "block")
            .mapInArrow(run_block, schema)
        )

    def _block_of(self, group_expr: str) -> str:
        return f"int(pmod(xxhash64({group_expr}), {self._n_blocks})) AS block"

    def _place(
        self,
        list_stats: DataFrame,
        has_oversized: bool,
        max_entity_work: int,
        max_group_work: float,
    ) -> None:
        """Split off the heavy entities and assign a ``block`` to all remaining reads."""
        aggregations = to_columns(
            f"bool_or(is_oversized) OR sum(length) > {max_entity_work} AS is_heavy",
            "double(sum(length)) AS work",
            f"max_by({self._key}, turn) AS longest",
            "max_by(n_readers, turn) AS n_readers",
        )
        salt = f"pmod(xxhash64(entity), 1 + floor(n_readers * work / {max_group_work}))"
        entities = materialize(
            self._reads.join(list_stats, self._key)
            .withColumn("turn", F.expr(f"shiftleft(length, 32) + hash({self._key})"))
            .groupBy("entity")
            .agg(*aggregations)
            .selectExpr("entity", "is_heavy", self._block_of(f"longest, {salt}"))
        )
        heavy_entities = materialize(entities.where("is_heavy").select("entity"))
        reads = self._reads
        if has_oversized:
            oversized_keys = materialize(
                list_stats.where("is_oversized").select(self._key)
            )
            self._entries = self._entries.join(oversized_keys, self._key, "left_anti")
        if not heavy_entities.isEmpty():
            self.heavy_reads = materialize(
                reads.join(heavy_entities, "entity", "left_semi")
            )
            reads = reads.join(heavy_entities, "entity", "left_anti")
        n_tasks = task_count(reads, self._n_reads, _READS_PER_TASK)
        send_reads = partial(shipping.send_reads, address="task")
        assign_blocks = partial(
            shipping.place_reads,
            of_reads=to_arrow_schema(reads.schema),
            n_blocks=self._n_blocks,
        )
        self._reads = materialize_compact(
            _copartition_by_key(
                reads, entities.drop("is_heavy"), "entity", n_tasks, send_reads
            ).mapInArrow(assign_blocks, f"{reads.schema.toDDL()}, block int")
        )


def _copartition_by_key(
    left: DataFrame, right: DataFrame, key: str, n_tasks: int, serialize_left: Callable
) -> DataFrame:
    """Serialize two DataFrames into payloads, co-partitioned by a key that must not be null."""
    task_id = F.pmod(F.xxhash64(F.col(key).cast("long")), n_tasks)
    sides = (left, serialize_left), (right, partial(shipping.send_rows, is_list=True))
    payloads = [
        df.withColumn("task", task_id).mapInArrow(serialize, shipping.PAYLOAD_SCHEMA)
        for df, serialize in sides
    ]
    return payloads[0].union(payloads[1]).repartitionById(n_tasks, "block")

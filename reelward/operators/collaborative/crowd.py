"""Tiled comparison of many densely connected entities, such as the raters of popular movies.

Exact results require every comparison, but not a row for each. The dense entities are partitioned
into *strips*, and the entities they are compared with into *bands*. Each task compares one strip
with one band in memory and returns only the top results per target, so the approach works for any
number of popular movies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelward.operators.collaborative import TARGET_KEYS
from reelward.operators.collaborative.blocks import TaskLimits
from reelward.operators.collaborative.kernels import dense, shipping
from reelward.operators.collaborative.measures import SimilaritySetting, pair_schema
from reelward.operators.joins import MAX_TASKS
from reelward.operators.ranking import score_desc_order, top_k_per_group
from reelward.operators.reshaping import union_by_name
from reelward.sources.workspace import materialize

TileKernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]

TOP_N_SCHEMA = "entity long, context long, estimate double, n_predictable long"
_NEIGHBOR_SCHEMA = (
    "setting int, entity long, context long, other long, rating double, score double"
)


@dataclass(frozen=True)
class DenseEntities:
    """The ``entities`` to process in tiles, along with the full ``ratings`` of all entities."""

    entities: DataFrame
    ratings: DataFrame
    limits: TaskLimits

    @classmethod
    def among(
        cls, heavy_reads: DataFrame | None, ratings: DataFrame, limits: TaskLimits
    ) -> tuple[DenseEntities | None, DataFrame | None]:
        """Return the heavy entities to tile, if there are enough, and the reads left for joins."""
        if heavy_reads is None:
            return None, None
        read_counts = heavy_reads.groupBy("entity").count()
        entities = materialize(
            read_counts.where(f"count <= {limits.tile_rows}").select("entity")
        )
        if entities.count() <= limits.few_entities:
            return None, heavy_reads
        remaining_reads = heavy_reads.join(entities, "entity", "left_anti")
        dense_entities = cls(entities, ratings.select(*TARGET_KEYS, "rating"), limits)
        return dense_entities, (
            None if remaining_reads.isEmpty() else materialize(remaining_reads)
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Keep only the rows of the dense entities."""
        return df.join(self.entities, "entity", "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Exclude the rows of the dense entities."""
        return df.join(self.entities, "entity", "left_anti")

    def related(self, measures: Sequence[str], min_support: int) -> DataFrame:
        """Pair each entity with every related ``other`` that has a higher id."""
        kernel = partial(
            dense.related_in_tile, measures=measures, min_support=min_support
        )
        return self._against_all(self.own(self.ratings), kernel, pair_schema(measures))

    def most_similar(self, setting: SimilaritySetting, k: int) -> DataFrame:
        """Return the top ``k`` related ``other`` entities for each entity."""
        measures = [setting.measure]
        min_support = setting.min_support
        kernel = partial(
            dense.related_in_tile, measures=measures, min_support=min_support, k=k
        )
        candidates = self._against_all(
            self.own(self.ratings), kernel, pair_schema(measures)
        )
        order = score_desc_order(setting.measure, "other")
        return top_k_per_group(candidates, ["entity"], order, k).drop("rank_no")

    def neighbors(
        self, targets: DataFrame, settings: Sequence[SimilaritySetting], k: int
    ) -> DataFrame:
        """Return the top ``k`` related raters per ``setting`` for the dense entities' targets."""
        kernel = partial(dense.neighbors_in_tile, settings=settings, k=k)
        candidates = self._against_all(self._asking(targets), kernel, _NEIGHBOR_SCHEMA)
        order = score_desc_order("score", "other")
        return top_k_per_group(candidates, ["setting", *TARGET_KEYS], order, k).drop(
            "rank_no"
        )

    def _asking(self, targets: DataFrame) -> DataFrame:
        targets = self.own(targets.select(*TARGET_KEYS))
        return union_by_name(
            [self.ratings.join(targets, "entity", "left_semi"), targets]
        )

    def _against_all(
        self, left: DataFrame, kernel: TileKernel, schema: str
    ) -> DataFrame:
        n_bands = math.ceil(self.ratings.count() / self.limits.tile_rows)
        right = self.ratings.withColumnRenamed("entity", "other")
        banded = right.withColumn("band", F.pmod(F.xxhash64("other"), n_bands))
        return apply_tile_kernel(left, banded, n_bands, self.limits, kernel, schema)


def apply_tile_kernel(
    left: DataFrame,
    right: DataFrame,
    n_bands: int,
    limits: TaskLimits,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Apply the kernel to each strip of ``left`` entities paired with each ``band`` of ``right``.

    A row is replicated only to tiles whose opposite side contains its ``context``, using null-safe
    equality. Replicated rows are shuffled as serialized payloads.
    """
    left = materialize(left)
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    n_strips = math.ceil(max(left.count() / limits.tile_rows, parallelism / n_bands))
    left = left.withColumn("strip", F.pmod(F.hash("entity"), n_strips))

    def assign_tiles(
        df: DataFrame, opposite: DataFrame, partition_col: str
    ) -> DataFrame:
        context_partitions = opposite.groupBy(F.col("context").alias("wanted")).agg(
            F.collect_set(partition_col)
        )
        tile_ids = F.expr(
            f"transform(across, {partition_col} -> bigint(strip) * {n_bands} + band)"
        )
        return (
            df.join(
                materialize(context_partitions.toDF("wanted", "across")),
                F.expr("context <=> wanted"),
            )
            .withColumn("blocks", tile_ids)
            .drop("wanted", "across", "strip", "band")
        )

    tiled = union_by_name(
        [assign_tiles(left, right, "band"), assign_tiles(right, left, "strip")]
    )
    row_schema = to_arrow_schema(tiled.drop("blocks").schema)

    def run_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipping.deserialize_copies(batches, row_schema)
        entities = table["entity"]
        yield from kernel(
            table.filter(entities.is_valid()), table.filter(entities.is_null())
        )

    return (
        tiled.mapInArrow(shipping.send_copies, shipping.PAYLOAD_SCHEMA)
        .withColumn("task", F.col("block") % MAX_TASKS)
        .repartitionById(min(n_strips * n_bands, MAX_TASKS), "task")
        .groupBy("task", "block")
        .applyInArrow(run_tile, schema)
    )

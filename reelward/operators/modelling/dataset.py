"""Encoded datasets for training and cross-validating regression models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import eq, ne

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelward.functions.columns import to_columns, lookup_by_index
from reelward.operators.joins import MAX_TASKS, task_count
from reelward.operators.modelling.encoding import Encoder
from reelward.operators.modelling.matrices import ENTRY_EXPRS, FeatureMatrix
from reelward.operators.parcels import narrowed, pack, unpack
from reelward.sources.workspace import materialize

# Maps each trial number to its held-out fold, or to None if the trial trains on all folds.
HeldOut = Mapping[int, int | None]

_COPIES_PER_TASK = 500_000
_ROWS_PER_BATCH = 10_000
_ROWS_PER_TASK = 200_000
# Below this many rows per task, the overhead of an extra task outweighs the added parallelism.
_MIN_ROWS_PER_TASK = 1_500
# Bits of precision in target sums, relative to the largest target, so integer targets stay exact.
_TARGET_BITS = 28


@dataclass(frozen=True)
class Dataset:
    """A feature matrix with its target.

    Attributes:
        rows: DataFrame with a unique ``id``, its ``fold``, the target ``y`` and the features ``x``.
        names: Feature names in index order.
        n_scaled: Number of leading features that are min-max scaled.
        n_numbers: Number of leading features that are numeric. The rest are one-hot flags.
        fold_sizes: Row count of each non-empty fold.
        largest_target: Maximum absolute value of ``y``.
    """

    rows: DataFrame
    names: Sequence[str]
    n_scaled: int
    n_numbers: int
    fold_sizes: Mapping[int, int]
    largest_target: float

    @classmethod
    def encode(
        cls,
        df: DataFrame,
        encoder: Encoder,
        id_column: str,
        target_column: str,
        fold_column: str,
    ) -> Dataset:
        """Encode the rows and materialize the result, since every fit rereads it."""
        columns = (
            f"bigint({id_column}) AS id",
            f"int({fold_column}) AS fold",
            f"double({target_column}) AS y",
            "x",
        )
        encoded_df = materialize(encoder.transform(df).selectExpr(*columns))
        agg_exprs = to_columns("count(*) AS size", "max(abs(y)) AS largest")
        fold_stats = sorted(encoded_df.groupBy("fold").agg(*agg_exprs).collect())
        return cls(
            encoded_df,
            list(encoder.sources),
            len(encoder.spec.scaled),
            len(encoder.spec.scaled) + len(encoder.spec.plain),
            {row.fold: row.size for row in fold_stats},
            max((row.largest for row in fold_stats), default=0.0),
        )

    @property
    def features(self) -> range:
        """The indices of all features."""
        return range(len(self.names))

    @property
    def shape(self) -> tuple[int, int]:
        """The numeric feature count and the total feature count."""
        return self.n_numbers, len(self.names)

    @property
    def target_step(self) -> float:
        """The power-of-two step used to quantize targets and errors before summing them."""
        return math.ldexp(1, math.frexp(self.largest_target)[1] - _TARGET_BITS)

    @property
    def usable_folds(self) -> list[int]:
        """The folds that give non-empty training and test sets."""
        return list(self.fold_sizes) if len(self.fold_sizes) > 1 else []

    def n_training_rows(self, held_out: int | None) -> int:
        """Return the number of rows outside the held-out fold."""
        return sum(size for fold, size in self.fold_sizes.items() if fold != held_out)

    def training_rows(self, held_out: HeldOut) -> DataFrame:
        """Replicate each row for every trial that trains on it, adding a ``trial`` column."""
        return self._repeated(held_out, ne)

    def test_rows(self, held_out: HeldOut) -> DataFrame:
        """Replicate each row for every trial that holds it out, adding a ``trial`` column."""
        return self._repeated(held_out, eq)

    def fold_bounds(self) -> dict[int, np.ndarray]:
        """Return each fold's numeric feature minima (row 0) and maxima (row 1)."""
        numeric_indices = range(self.n_numbers)
        bound_exprs = [
            f"{agg}(nvl(x[{i}], 0D))" for agg in ("min", "max") for i in numeric_indices
        ]
        fold_stats = (
            self.rows.groupBy("fold")
            .agg(F.expr(f"array({', '.join(bound_exprs)})"))
            .collect()
        )
        return {
            fold: np.reshape(bounds, (2, self.n_numbers)) for fold, bounds in fold_stats
        }

    def spread(self, n_partitions: int) -> DataFrame:
        """Select ``id``, ``fold``, quantized ``y`` and ``ENTRY_EXPRS``, repartitioned by ``id``."""
        y = (F.rint(F.col("y") / self.target_step) * self.target_step).alias("y")
        return self.rows.select("id", "fold", y, *to_columns(*ENTRY_EXPRS)).repartition(
            n_partitions, "id"
        )

    def arrays(self, partitioned_df: DataFrame | None = None) -> RDD:
        """Return an RDD of NumPy batches: ids, folds, targets and ``FeatureMatrix`` fields.

        Tree training makes hundreds of short passes over the same rows. An RDD can cache them in
        the required format and starts each pass much faster than a DataFrame query. If given,
        ``partitioned_df`` (the output of ``spread``) is used without repartitioning.
        """
        n_rows = self.n_training_rows(None)
        shape = self.shape
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(n_rows // _MIN_ROWS_PER_TASK, n_cores)
        n_partitions = min(max(n_rows // _ROWS_PER_TASK, parallelism, 2), MAX_TASKS)

        def serialize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    chunk = batch.slice(start, _ROWS_PER_BATCH)
                    numeric_values, flags, _ = FeatureMatrix.of(chunk, *shape)
                    fields = {
                        name: chunk[name].to_numpy() for name in ("id", "fold", "y")
                    }
                    payload = pack(
                        fields | {"numbers": numeric_values, "flags": narrowed(flags)}
                    )
                    yield pa.record_batch({"parcel": [payload]})

        def deserialize_batch(row: Row) -> tuple:
            ids, folds, y, *feature_arrays = unpack(row.parcel).values()
            x = (
                *(array.reshape(-1, len(ids)) for array in feature_arrays),
                shape[1] - shape[0],
            )
            return ids, folds, y, x

        partitioned_df = (
            self.spread(n_partitions) if partitioned_df is None else partitioned_df
        )
        # Pass each batch to the RDD as one binary value to avoid a Python object per number.
        return partitioned_df.mapInArrow(serialize_batches, "parcel binary").rdd.map(
            deserialize_batch
        )

    def _repeated(
        self, held_out: HeldOut, predicate: Callable[[int, int | None], bool]
    ) -> DataFrame:
        trials_by_fold = [
            [
                trial
                for trial, test_fold in held_out.items()
                if predicate(fold, test_fold)
            ]
            for fold in range(max(self.fold_sizes, default=0) + 1)
        ]
        n_output_rows = sum(
            size * len(trials_by_fold[fold]) for fold, size in self.fold_sizes.items()
        )
        df = self.rows if n_output_rows else self.rows.limit(0)
        if len(held_out) > 1:
            # Spark sizes tasks by their input, so repartition for the row count after the explode.
            df = df.repartition(task_count(df, n_output_rows, _COPIES_PER_TASK), "id")
        return df.withColumn(
            "trial", F.explode(lookup_by_index(trials_by_fold, "array<int>", "fold"))
        )

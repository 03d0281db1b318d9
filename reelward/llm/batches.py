"""Run NumPy and Arrow code in Spark tasks on batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Model = TypeVar("Model")
ColumnFunc = Callable[..., pa.Array]
GroupFunc = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores if it would use at most half of them.

    Also sets a small Arrow batch size unless the session already configures one. Multiple off-heap
    copies of 64 MB batches cost an executor hundreds of megabytes with no speedup.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    n_cores = spark.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size with its code, and return a loader to call in tasks."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def apply_arrow_udf(
    func: ColumnFunc,
    return_type: str,
    *args: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one Arrow array per input column."""
    return apply_arrow_udf_with_setup(
        lambda: func, return_type, *args, slice_bytes=slice_bytes
    )


def apply_arrow_udf_with_setup(
    setup: Callable[[], ColumnFunc],
    return_type: str,
    *args: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``apply_arrow_udf``, but ``setup`` creates the function once per non-empty task."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or setup()
            for chunk in slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield func(*chunk.columns)

    columns = [F.col(arg) if isinstance(arg, str) else arg for arg in args]
    packed = F.struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of its result.
    return F.arrow_udf(process_slices, return_type).asNondeterministic()(packed)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    packed = df.withColumn(temp_col, struct)
    fields = packed.schema[temp_col].dataType.names
    return packed.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunc, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group offsets within each batch.

    Unlike ``applyInArrow``, this has no per-group overhead, so it suits millions of small groups.
    Keys must be non-null integers, and the caller must bound the group size.
    """

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for chunk in slice_batch(batch, SLICE_BYTES):
                chunk = (
                    pa.Table.from_batches([*pending, chunk])
                    .combine_chunks()
                    .to_batches()[0]
                )
                key_changed = np.any(
                    [np.diff(chunk[key].to_numpy()) != 0 for key in keys], axis=0
                )
                group_starts = np.append(0, np.flatnonzero(key_changed) + 1)
                pending = [chunk.slice(group_starts[-1])]
                if group_starts[-1]:
                    yield func(chunk.slice(0, group_starts[-1]), group_starts)
        for last_group in pending:
            yield func(last_group, np.array([0, len(last_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, schema)
    )


def slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices of at most ``slice_bytes`` plus one row."""
    sizes = np.full(len(batch), 64, np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)

"""Skew-resistant ranking operators that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelward.functions.columns import column, lookup_by_index, quoted
from reelward.functions.numbers import score_sort_key
from reelward.sources.workspace import materialize

Order = Sequence[Column | str]


def score_desc_order(score_column: str, id_column: str) -> list[Column]:
    """Return the standard ranking order: score descending (to 9 decimals), then ID ascending."""
    return [score_sort_key(score_column).desc(), F.col(id_column)]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank_no`` first. Tasks emit only their top k."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies
    the limit before the shuffle, so each task emits at most ``k`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, keeping nulls, plus any ``aggregates``.

    ``order_by`` must be unique per key. Hot keys reduce to one row per task before the shuffle.
    A window is faster for wide rows, but does not compute the aggregates or support streaming.
    """
    if not aggregates:
        return top_k_per_group(df, keys, [column(order_by).desc()], 1).drop("rank_no")
    last_values = [
        F.expr(f"max_by({quoted(name)}, {quoted(order_by)}) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*map(column, keys)).agg(*last_values, *aggregates)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    Rows are range-partitioned evenly regardless of group skew. Each partition is summed
    independently and then offset by the group's total from earlier partitions. The keys must
    be non-null, and the ordering must have no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_offset", F.sum("_weight").over(offset_window) - F.col("_weight"))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(offsets_df, [*keys, "_slice"]).select(
        *map(column, df.columns),
        (F.col("_offset") + F.sum(weight).over(running_window)).alias(output_column),
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty."""
    if keys:
        return add_running_total(df, keys, order_by, F.lit(1), output_column)
    id_exprs = [
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _mark",
    ]
    partitioned_df = materialize(df.orderBy(*order_by).selectExpr("*", *id_exprs))
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_mark"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_preceding = 0
    for partition_id, min_row_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding + 1 - min_row_id
        n_preceding += n_rows
    offset = lookup_by_index(offsets, "long", "_slice")
    return partitioned_df.withColumn(output_column, F.col("_mark") + offset).drop(
        "_slice", "_mark"
    )

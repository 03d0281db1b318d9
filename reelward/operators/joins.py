"""Equi-joins for cases of key skew that adaptive query execution (AQE) does not handle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1_000
MAX_TASKS = 200_000
_MATCHES_PER_TASK = 4_000_000
# A key is hot above this row count. Only the most frequent keys are salted, which leaves every
# other key with less than a thousandth of the table.
_HOT_ROWS = 1_000_000
_MAX_HOT_KEYS = 1_000
_N_SALTS = 1_024


def find_hot_keys(df: DataFrame, key: str, more_than: int, at_most: int) -> list[int]:
    """Return up to ``at_most`` non-null keys with over ``more_than`` rows, most frequent first."""
    counts = (
        df.groupBy(key).count().filter(f"count > {more_than} AND {key} IS NOT NULL")
    )
    return [row[key] for row in counts.orderBy(F.desc("count"), key).take(at_most)]


def hot_keys(
    df: DataFrame, key: str, n_rows: int, hot_rows: int = _HOT_ROWS
) -> list[int]:
    """Return the keys to salt, skipping the scan if ``n_rows`` is too small for any to be hot."""
    return find_hot_keys(df, key, hot_rows, _MAX_HOT_KEYS) if n_rows > hot_rows else []


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_key_values: Sequence[int]
) -> DataFrame:
    """Inner join to a lookup with one row per ``key``, salting hot keys to spread them over tasks.

    Use this when the lookup comes directly from an aggregation on the join key. Spark does not
    shuffle such a table again, so it cannot split a skewed partition by itself.
    """
    if not hot_key_values:
        return df.join(lookup, key)
    n_salts = F.expr(
        f"if({key} IN ({', '.join(map(str, hot_key_values))}), {_N_SALTS}, 1)"
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated = lookup.withColumn("_salt", explode_range(n_salts))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on ``key``, with partitions sized by the number of output rows.

    AQE sizes tasks by their input, so it misses a key whose few thousand rows on each side produce
    millions of matches. Each side of such a key is salted into buckets of about ``tile_rows`` rows,
    and every pair of buckets (a tile) gets its own join key. Both inputs are scanned more than
    once and should be cheap to read.
    """
    key_counts = count_rows_per_key(left, right, key).selectExpr(
        "*", "double(n_left) * n_right AS n_matches"
    )
    is_hot = F.expr(f"n_matches > {tile_rows**2}")
    n_matches, n_hot = key_counts.agg(F.sum("n_matches"), F.count_if(is_hot)).first()

    join_keys = [key]
    if n_hot:
        salt_counts = key_counts.filter(is_hot).selectExpr(
            key,
            f"ceil(n_left / {tile_rows}) AS _rows",
            f"ceil(n_right / {tile_rows}) AS _columns",
        )
        left = _salt_and_replicate(left, salt_counts, key, own="_row", across="_column")
        right = _salt_and_replicate(
            right, salt_counts, key, own="_column", across="_row"
        )
        join_keys += ["_row", "_column"]

    n_partitions = task_count(left, n_matches or 0, _MATCHES_PER_TASK)
    joined = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``combine`` per group. The caller must bound group sizes."""
    # Re-alias the columns, or Spark drops any that both sides take from the same source.
    groups = [df.toDF(*df.columns).groupBy(*keys) for df in (left, right)]
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(lambda lhs, rhs: combine(lhs, rhs), schema)
    )


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per non-null ``key`` on each side, as ``n_left`` and ``n_right``."""
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    return (
        tagged_keys.dropna()
        .groupBy(key)
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
    )


def split_count(df: DataFrame, total_work: float, work_per_split: int) -> int:
    """Return the number of splits needed, rounded up to a positive multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(total_work / work_per_split / n_cores), 1)


def task_count(df: DataFrame, total_work: float, work_per_task: int) -> int:
    """Return the number of tasks for a stage: one per split, capped at ``MAX_TASKS``."""
    return min(split_count(df, total_work, work_per_task), MAX_TASKS)


def explode_range(count: Column) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    return F.explode(F.sequence(F.expr("0L"), count.cast("long") - 1))


def _salt_and_replicate(
    df: DataFrame, salt_counts: DataFrame, key: str, own: str, across: str
) -> DataFrame:
    """Salt each row in column ``own`` and replicate it for each of the other side's salts."""
    return (
        df.join(salt_counts, key, "left")
        .fillna(1, ["_rows", "_columns"])
        .withColumn(own, F.pmod(F.xxhash64(*df.columns), F.col(f"{own}s")))
        .withColumn(across, explode_range(F.col(f"{across}s")))
        .drop("_rows", "_columns")
    )

"""Tests that Slope One tiling is exact for any partitioning and bounds rating replication."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from reelward.operators.collaborative.blocks import TaskLimits
from reelward.operators.collaborative.crowd import apply_tile_kernel
from reelward.operators.modelling.validation import split_fold
from reelward.sources.workspace import materialize


def make_heavy_user_data(spark, n_accounts, n_each):
    """Generate ratings and targets for users who each share half their movies with the next."""
    ratings_df = spark.range(n_accounts * n_each).selectExpr(
        f"id div {n_each} AS context",
        f"id div {n_each} * {n_each // 2} + id % {n_each} AS entity",
        "double(1 + pmod(hash(id), 10)) / 2 AS rating",
        "pmod(xxhash64(id), 5) AS fold",
    )
    return split_fold(materialize(ratings_df), "fold", 0)


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).glob("*/*.data")
    }


def test_tile_shuffle_uses_under_four_bytes_per_replicated_rating(spark):
    left_df, _ = make_heavy_user_data(spark, n_accounts=10, n_each=10_000)
    right_df = left_df.selectExpr(
        "entity AS other", "context", "rating", "entity % 4 AS band"
    )

    def sum_ratings(left, right):
        totals = [side["rating"].to_numpy().sum() for side in (left, right)]
        yield pa.record_batch({"n": [len(left), len(right)], "total": totals})

    n_ratings, total = left_df.selectExpr("count(*)", "sum(rating)").first()
    existing_files = list_shuffle_files(spark)
    tiles = apply_tile_kernel(
        left_df,
        right_df,
        4,
        TaskLimits(tile_rows=25_000),
        sum_ratings,
        "n long, total double",
    )
    assert np.sum(tiles.collect(), axis=0).tolist() == [8 * n_ratings, 8 * total]
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - existing_files)
        < 4 * 8 * n_ratings
    )

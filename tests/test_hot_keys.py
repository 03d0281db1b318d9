"""Tests for joins and ranking on skewed tables where one key has at least a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelward.operators.joins import hot_keys, salted_join, tiled_join
from reelward.operators.lookalikes import LookalikeIndex, join_members_by_position
from reelward.operators.ranking import (
    get_last_row_per_key,
    add_row_number,
    add_running_total,
)
from reelward.sources.tables import create_small_dataframe
from tests.support import assert_same, collect_by_key

N_ROWS = 15_000


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed rows, with auto-broadcast and partition coalescing disabled to mimic a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    columns = "id", "if(id % 3 = 0, 7, id % 500) AS key", "id * 37 % 101 AS score"
    return session.range(N_ROWS).selectExpr(*columns)


def largest_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_tiled_join_distributes_hot_key_across_partitions(rows):
    left = rows.filter("id < 900").select("key", "id")
    right = rows.filter("id < 600").selectExpr("key", "id AS partner")
    tiled = tiled_join(left, right, "key", tile_rows=20)
    assert_same(tiled.select("key", "id", "partner"), left.join(right, "key"))
    assert largest_share(tiled) < 0.4 < 0.9 < largest_share(left.join(right, "key"))


def test_salted_join_distributes_hot_key_across_partitions(rows):
    totals = rows.groupBy("key").count()
    skewed_keys = hot_keys(rows, "key", N_ROWS, hot_rows=1_000)
    assert skewed_keys == [7]
    salted = salted_join(rows, totals, "key", skewed_keys)
    assert_same(salted, rows.join(totals, "key"))
    assert largest_share(salted) < 0.2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_add_row_number_matches_window_function(rows, keys):
    order = [F.desc("score"), "id"]
    expected = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    assert_same(add_row_number(rows, keys, order, "n"), rows.withColumn("n", expected))


def test_running_total_accumulates_across_partitions(rows):
    expected = F.sum("score").over(Window.partitionBy("key").orderBy("id"))
    result_df = add_running_total(rows, ["key"], ["id"], F.col("score"), "so_far")
    assert_same(result_df, rows.withColumn("so_far", expected))


def test_large_member_request_selects_lowest_ids_in_group(rows):
    index = LookalikeIndex.of(rows, "id", "key")
    take_expr = "CASE key WHEN 7 THEN 4500 WHEN 8 THEN 1 ELSE 0 END AS take"
    requests = index.groups.selectExpr("start", take_expr)
    hot_key_ids = [n for n in range(N_ROWS) if n % 3 == 0 or n % 500 == 7]
    assert set(
        collect_by_key(join_members_by_position(requests, index.members), "id")
    ) == {8, *hot_key_ids[:4_500]}


def test_last_row_per_key_preserves_nulls(spark):
    versions = [(1, 5, None), (1, 2, "old"), (2, 3, "only")]
    records = create_small_dataframe(spark, versions, "key int, n int, text string")
    assert (
        sorted(get_last_row_per_key(records, ["key"], "n").collect()) == versions[::2]
    )
    latest_df = get_last_row_per_key(records, ["key"], "n", F.count("*"))
    assert sorted(latest_df.collect()) == [(1, 5, None, 2), (2, 3, "only", 1)]

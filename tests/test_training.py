"""Tests for training set shuffles when there are too many popular movies to broadcast."""

from pyspark.sql import functions as F

from reelward.plans.movies import training


def test_ratings_are_shuffled_once_and_hot_movie_spans_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(training, "_HIT_ROWS", 500, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ratings = session.range(2_021).selectExpr(
        "id % 1000 AS user_id",
        "CASE WHEN id < 2000 THEN 1L WHEN id < 2011 THEN 2L ELSE 3L END AS movie_id",
        "double(5 - id div 1000) AS rating",
        "id AS rated_at",
    )
    training_df = training.build_training_set(ratings)
    training_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and not any("user_id" in line for line in shuffles)
    rows = training_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(user, 1, 4.0) for user in range(1_000)] + [
        (user, 2, 3.0) for user in range(11)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({row.task for row in rows if row.movie_id == 1}) == 4

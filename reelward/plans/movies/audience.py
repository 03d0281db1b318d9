"""Viewing reports used to decide which titles to promote or retire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.dates import epoch_date, epoch_timestamp
from reelward.functions.numbers import score_sort_key
from reelward.operators.joins import find_hot_keys
from reelward.operators.ranking import add_row_number, top_k_per_group
from reelward.plans.movies.training import valid_rating
from reelward.sources.tables import read_table
from reelward.sources.workspace import materialize


def find_most_active_user(ratings: DataFrame) -> int | None:
    """Return the ID of the user with the most rating rows, breaking ties by lowest ID."""
    return next(iter(find_hot_keys(ratings, "user_id", more_than=0, at_most=1)), None)


def viewing_history(
    spark: SparkSession, input_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return one user's view count, first and last view times and mean rating per movie.

    Defaults to the most active user. The user filter is pushed down to the scan for file skipping.
    """
    ratings = read_table(spark, input_dir, "ratings")
    target_user_id = F.lit(
        find_most_active_user(ratings) if user_id is None else user_id
    )
    view_time = epoch_timestamp(F.col("rated_at"))
    return (
        ratings.filter(F.col("user_id") == target_user_id)
        .groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("n_views"),
            F.min(view_time).alias("first_view"),
            F.max(view_time).alias("last_view"),
            F.avg(valid_rating()).alias("mean_rating"),
        )
        .join(read_table(spark, input_dir, "movies"), "movie_id", "left")
        .select(
            "user_id",
            "movie_id",
            "title",
            "n_views",
            "first_view",
            "last_view",
            "mean_rating",
        )
    )


def distinct_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate rating rows and count the occurrences of each."""
    ratings = read_table(spark, input_dir, "ratings")
    return ratings.groupBy(*ratings.columns).agg(F.count("*").alias("n_copies"))


def movie_popularity_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank every movie in the movies table by view count, then by mean valid rating."""
    view_stats = (
        read_table(spark, input_dir, "ratings")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_views"),
            F.count_distinct("user_id").alias("n_viewers"),
            F.avg(valid_rating()).alias("mean_rating"),
        )
    )
    movies = (
        read_table(spark, input_dir, "movies")
        .drop("genres")
        .join(view_stats, "movie_id", "left")
        .fillna(0, ["n_views", "n_viewers"])
    )
    order_by = [
        F.desc("n_views"),
        score_sort_key("mean_rating").desc_nulls_last(),
        "movie_id",
    ]
    return add_row_number(movies, [], order_by, "rank_no").select(
        "movie_id", "rank_no", "title", "n_views", "n_viewers", "mean_rating"
    )


def monthly_top_movies(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` movies by distinct viewers, with the previous month's count."""
    month = F.trunc(epoch_date(F.col("rated_at")), "month").alias("month_start")
    monthly_viewers = materialize(
        read_table(spark, input_dir, "ratings")
        .select(month, "movie_id", "user_id")
        .dropna()
        .groupBy("month_start", "movie_id")
        .agg(F.count_distinct("user_id").alias("n_viewers"))
    )
    prev_month_viewers = monthly_viewers.select(
        F.add_months("month_start", 1).alias("month_start"),
        "movie_id",
        F.col("n_viewers").alias("prev_viewers"),
    )
    return (
        top_k_per_group(
            monthly_viewers, ["month_start"], [F.desc("n_viewers"), "movie_id"], k
        )
        .join(prev_month_viewers, ["month_start", "movie_id"], "left")
        .join(read_table(spark, input_dir, "movies"), "movie_id", "left")
        .fillna(0, ["prev_viewers"])
        .select(
            "month_start", "rank_no", "movie_id", "title", "n_viewers", "prev_viewers"
        )
    )

"""Training set and summary statistics for the collaborative filtering recommenders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.numbers import assign_fold
from reelward.operators.collaborative import HIGHEST_RATING, LOWEST_RATING
from reelward.operators.collaborative.baselines import Biases, rating_summary
from reelward.operators.joins import explode_range
from reelward.operators.reshaping import union_with_label
from reelward.plans.movies.catalog import popular_movies
from reelward.sources.tables import read_table
from reelward.sources.workspace import materialize

BY_USER = {"user_id": "entity", "movie_id": "context"}
BY_MOVIE = {"movie_id": "entity", "user_id": "context"}

# Movies with more rows than this are hot keys. The largest are salted by user ID to reduce skew.
_HIT_ROWS = 100_000
_MAX_HOT_MOVIES = 1_000
_HOT_MOVIE_SALT_BUCKETS = 256


def valid_rating() -> Column:
    """Return ``rating`` if it is within the valid range, otherwise null."""
    return F.when(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING), F.col("rating")
    )


def current_ratings(
    ratings: DataFrame, keys: Sequence[str] = ("user_id", "movie_id")
) -> DataFrame:
    """Return the latest valid rating per user and movie from a batch or streaming DataFrame.

    Null timestamps sort earliest, and ties on timestamp are broken by the higher rating.
    ``keys`` may include extra columns that are functionally dependent on the user and movie.
    """
    return (
        ratings.dropna(subset=["user_id", "movie_id"])
        .filter(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))
        .groupBy(*keys)
        .agg(F.max(F.struct("rated_at", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.rated_at")
    )


def build_training_set(ratings: DataFrame) -> DataFrame:
    """Return the latest ratings of popular movies with deterministic 5-fold and 2-fold splits.

    The join and the deduplication share one shuffle on the salted movie key. That shuffle also
    co-locates each movie's ratings, which reduces the size of downstream writes and shuffles.
    """
    popular_counts = materialize(popular_movies(ratings))
    hot_movies = (
        popular_counts.filter(f"n_ratings > {_HIT_ROWS}")
        .orderBy(F.desc("n_ratings"))
        .take(_MAX_HOT_MOVIES)
    )
    is_hot = F.col("movie_id").isin([row.movie_id for row in hot_movies])
    n_buckets = F.when(is_hot, _HOT_MOVIE_SALT_BUCKETS).otherwise(1)
    salted_ratings = ratings.withColumn(
        "part", F.pmod(F.xxhash64("user_id"), n_buckets)
    )
    salted_movies = popular_counts.withColumn("part", explode_range(n_buckets)).hint(
        "shuffle_hash"
    )
    matched = salted_ratings.join(salted_movies, ["movie_id", "part"], "left_semi")
    return current_ratings(matched, ["movie_id", "part", "user_id"]).select(
        "user_id",
        "movie_id",
        "rating",
        *[assign_fold(n, "user_id", "movie_id").alias(f"fold{n}") for n in (5, 2)],
    )


def load_training(
    spark: SparkSession, input_dir: str, sides: dict[str, str], *fold_columns: str
) -> DataFrame:
    """Materialize the training set, renaming IDs per ``sides`` (``BY_USER`` or ``BY_MOVIE``)."""
    training = training_ratings(spark, input_dir).select(
        *sides, "rating", *fold_columns
    )
    return materialize(training.withColumnsRenamed(sides))


def restore_id_columns(rows: DataFrame, sides: dict[str, str]) -> DataFrame:
    """Rename ``entity`` and ``context`` back to the original ID column names."""
    return rows.withColumnsRenamed({role: name for name, role in sides.items()})


def training_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one valid rating per user and popular movie, with its cross-validation folds."""
    return build_training_set(read_table(spark, input_dir, "ratings"))


def rating_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute count, mean, spread and range of training ratings per user, per movie and overall."""
    side = (
        F.when(F.col("user_id").isNotNull(), "user")
        .when(F.col("movie_id").isNotNull(), "movie")
        .otherwise("all")
    )
    stats = (
        training_ratings(spark, input_dir)
        .groupingSets([["user_id"], ["movie_id"], []], "user_id", "movie_id")
        .agg(*rating_summary())
    )
    entity_id = F.coalesce("user_id", "movie_id", F.lit(0))
    return stats.select(
        side.alias("side"), entity_id.alias("entity_id"), *stats.columns[2:]
    )


def baseline_biases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute user and movie biases relative to the global mean training rating."""
    biases = Biases.fit(load_training(spark, input_dir, BY_USER))
    side_biases = {"user": biases.entities, "movie": biases.contexts}
    return union_with_label(
        {
            side: df.toDF("entity_id", "n_ratings", "bias")
            for side, df in side_biases.items()
        },
        "side",
    )

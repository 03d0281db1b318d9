"""Build the catalog of movies with enough ratings to recommend, along with their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.dates import epoch_timestamp
from reelward.sources.tables import read_tables, write_table, write_tables
from reelward.sources.workspace import materialize, resolve_output_folder

# A movie is popular once it has more rating rows than this.
POPULARITY_THRESHOLD = 10


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per movie, including duplicate and invalid ratings."""
    grouped = ratings.dropna(subset="movie_id").groupBy("movie_id")
    return grouped.agg(F.expr("count(*) AS n_ratings"))


def popular_movies(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``n_ratings`` for popular movies, even if not in the movies table."""
    return rating_counts(ratings).filter(F.col("n_ratings") > POPULARITY_THRESHOLD)


def popular_ratings(ratings: DataFrame, popular_counts: DataFrame) -> DataFrame:
    """Return all rating rows for popular movies.

    ``popular_counts`` should be materialized so that Spark can broadcast it when it is small
    enough, and otherwise split the skewed partitions of heavily rated movies.
    """
    return ratings.join(popular_counts, "movie_id", "left_semi").select(
        "user_id", "movie_id", F.col("rating").alias("movie_rating"), "rated_at"
    )


def catalog_movies(movies: DataFrame, popular_counts: DataFrame) -> DataFrame:
    """Return the popular movies present in ``movies``, with their ``n_ratings``."""
    return movies.join(popular_counts, "movie_id")


def viewing_events(ratings_final: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich popular ratings with a timestamp and title; the title is null for unmatched movies."""
    return ratings_final.join(movies, "movie_id", "left").select(
        "user_id",
        "movie_id",
        "movie_rating",
        epoch_timestamp(F.col("rated_at")).alias("view_time"),
        "title",
    )


def write_catalog(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write ``movies_sel``, ``ratings_final`` and ``movies_final``, and return them by name."""
    popular_counts = write_table(popular_movies(ratings), folder, "movies_sel")
    tables = {
        "ratings_final": popular_ratings(ratings, popular_counts),
        "movies_final": catalog_movies(movies, popular_counts),
    }
    return {"movies_sel": popular_counts, **write_tables(tables, folder)}


def popular_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three catalog tables and return ``movies_final``."""
    ratings, movies = read_tables(spark, input_dir, "ratings", "movies")
    return write_catalog(ratings, movies, resolve_output_folder(spark, output_dir))[
        "movies_final"
    ]


def rating_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one viewing event per rating row of a popular movie."""
    ratings, movies = read_tables(spark, input_dir, "ratings", "movies")
    events = viewing_events(
        popular_ratings(ratings, materialize(popular_movies(ratings))), movies
    )
    return write_table(
        events, resolve_output_folder(spark, output_dir), "rating_events"
    )

"""Streaming jobs that maintain the movie service's tables from ratings.

Each job processes all available files and returns its table. Rerunning it with the same output
folder processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelward.functions.columns import to_columns
from reelward.functions.dates import epoch_date
from reelward.functions.titles import genre_list
from reelward.operators.joins import task_count
from reelward.plans.movies.refresh import IncrementalCatalog
from reelward.plans.movies.training import current_ratings, valid_rating
from reelward.session import overridden
from reelward.sources.tables import InputError, read_table, stream_table
from reelward.sources.workspace import resolve_output_folder
from reelward.streaming.runner import (
    FILES_PER_BATCH,
    accumulate_stream,
    catch_up,
    upsert_stream,
)

# Sentinel for a user's total movie count. No real genre has an empty name.
_ANY_GENRE = ""
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_RATINGS_PER_TASK = 500_000
# A view record takes ten bytes in a shuffle but expands to hundreds as per-genre counts.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def stream_popular_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish a movie's ratings once it has more than ten, backfilling the earlier ones."""
    folder = resolve_output_folder(spark, output_dir)
    catalog = IncrementalCatalog(spark, f"{folder}/streamed_catalog")
    ratings = stream_table(spark, input_dir, "ratings", files_per_batch)
    writer = ratings.writeStream.foreachBatch(
        lambda batch_df, batch_id: catalog.apply(batch_id, batch_df)
    )
    catch_up(writer, folder, "streamed_catalog")
    return catalog.ratings()


def stream_current_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest valid rating per user and movie, regardless of arrival order."""
    latest_ratings = current_ratings(
        stream_table(spark, input_dir, "ratings", files_per_batch)
    )
    folder = resolve_output_folder(spark, output_dir)
    return upsert_stream(
        latest_ratings, ["user_id", "movie_id"], folder, "current_ratings"
    )


def stream_genre_daily_views(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the view count and mean valid rating per genre and UTC day."""
    keys = ["view_day", "genre"]
    genres = _load_movie_genres(spark, input_dir)
    views = stream_table(spark, input_dir, "ratings", files_per_batch).select(
        "movie_id",
        epoch_date(F.col("rated_at")).alias("view_day"),
        valid_rating().alias("rating"),
    )

    def aggregate_daily_views(batch_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "count(*) AS n_views",
            "count(rating) AS n_rated",
            "nvl(sum(rating), 0) AS stars",
        )
        joined_df = batch_df.dropna(subset="view_day").join(genres, "movie_id")
        exploded_df = joined_df.withColumn("genre", F.explode("genres"))
        return exploded_df.groupBy(*keys).agg(*to_columns(*agg_exprs))

    daily_totals = accumulate_stream(
        views,
        aggregate_daily_views,
        keys,
        resolve_output_folder(spark, output_dir),
        "genre_daily_views",
    )
    return daily_totals.selectExpr(
        *keys, "n_views", "try_divide(stars, n_rated) AS mean_rating"
    )


def stream_user_genre_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each genre's share of a user's watched movies, counting only those in ``movies``."""
    keys = ["user_id", "genre"]
    genres = _load_movie_genres(spark, input_dir)
    first_views = _deduplicate_views(
        stream_table(spark, input_dir, "ratings", files_per_batch)
    )

    def count_user_genres(batch_df: DataFrame) -> DataFrame:
        genre = F.explode(F.array_append("genres", _ANY_GENRE))
        exploded_df = batch_df.join(genres, "movie_id").withColumn("genre", genre)
        return exploded_df.groupBy(*keys).agg(F.expr("count(*) AS n_movies"))

    folder = resolve_output_folder(spark, output_dir)
    # AQE does not apply to stateful streams, so size the shuffle partitions up front.
    n_tasks = task_count(
        genres, _count_available_ratings(spark, input_dir), _RATINGS_PER_TASK
    )
    n_partitions = max(n_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    with overridden(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions), **_SMALL_PARTITION_SETTINGS}
    ):
        counts = accumulate_stream(
            first_views, count_user_genres, keys, folder, "user_genre_profiles"
        )
    return (
        counts.repartition(n_tasks, "user_id")
        .withColumn("n_seen", F.max("n_movies").over(Window.partitionBy("user_id")))
        .filter(F.col("genre") != _ANY_GENRE)
        .withColumn("weight", F.col("n_movies") / F.col("n_seen"))
    )


def _deduplicate_views(ratings: DataFrame) -> DataFrame:
    """Emit each non-null (user, movie) pair only in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, partial aggregation collapses heavily duplicated pairs before the
    shuffle. ``current_timestamp`` is constant within a micro-batch and is preserved on replay.
    """
    return (
        ratings.selectExpr("user_id", "movie_id", "current_timestamp() AS batch_time")
        .dropna()
        .groupBy("user_id", "movie_id")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )


def _count_available_ratings(spark: SparkSession, input_dir: str) -> int:
    """Count the available ratings, returning 0 if the stream starts before any file exists."""
    try:
        return read_table(spark, input_dir, "ratings").count()
    except InputError:
        return 0


def _load_movie_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    movies = read_table(spark, input_dir, "movies")
    return movies.select("movie_id", genre_list(F.col("genres")).alias("genres"))

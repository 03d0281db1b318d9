"""Incremental batch updates to the popular movie catalog, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelward.functions.dates import epoch_date
from reelward.operators.ranking import top_k_per_group
from reelward.plans.movies.catalog import POPULARITY_THRESHOLD, rating_counts
from reelward.sources.deliveries import AppendTable, UpsertTable
from reelward.sources.folders import TemporaryFolder
from reelward.sources.schemas import SCHEMAS
from reelward.sources.tables import read_table, write_table
from reelward.sources.workspace import resolve_output_folder, get_shared_folder

_RATING_SCHEMA = "user_id long, movie_id long, movie_rating double, rated_at long"
_COUNT_SCHEMA = (
    "movie_id long, n_ratings long, entered_with long, n_at_entry long, "
    f"held array<struct<{_RATING_SCHEMA}>>"
)
_IS_POPULAR = f"n_ratings > {POPULARITY_THRESHOLD}"


class IncrementalCatalog:
    """Incrementally maintained rating counts per movie and ratings of popular movies.

    Until a movie is popular, its ratings (at most ten) are buffered in the counts table's ``held``
    column. A batch therefore never rereads earlier batches or collects all of a hot key's ratings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        count_schema = StructType.fromDDL(_COUNT_SCHEMA)
        rating_schema = StructType.fromDDL(_RATING_SCHEMA)
        self._counts = UpsertTable(
            spark, f"{folder}/movie_counts", count_schema, ["movie_id"]
        )
        self._published = AppendTable(spark, f"{folder}/popular_ratings", rating_schema)
        self._journal = AppendTable(
            spark, f"{folder}/ratings_taken_in", SCHEMAS["ratings"]
        )

    def catch_up(self, ratings: DataFrame) -> None:
        """Ingest new rows from the full ratings table as one batch per year, in year order.

        Each batch is first appended to a write-ahead journal. Later runs use the journal to detect
        new rows for any year and to replay interrupted batches.
        """
        year_col = F.coalesce(F.year(epoch_date(F.col("rated_at"))), F.lit(0))
        n_journaled = len(self._journal.deliveries())
        new_ratings = (
            ratings.exceptAll(self._journal.read()) if n_journaled else ratings
        )
        staging = TemporaryFolder(
            ratings.sparkSession, get_shared_folder(ratings.sparkSession)
        )
        staged = write_table(
            new_ratings.withColumn("year", year_col), staging.path, "new", ["year"]
        )
        years = sorted(row.year for row in staged.select("year").distinct().collect())
        for sequence_number, year in enumerate(years, n_journaled):
            self._journal.append(
                f"{year} {sequence_number}", staged.filter(F.col("year") == year)
            )
        staging.remove()
        published_ids = set(self._published.deliveries())
        for batch_id in self._journal.deliveries():
            if batch_id not in published_ids:
                self.apply(
                    int(batch_id.split()[0]), self._journal.changes(batch_id), batch_id
                )

    def apply(
        self, batch_number: int, ratings: DataFrame, batch_id: str | None = None
    ) -> None:
        """Apply a numbered batch of ratings idempotently.

        Batches that share a number each need a unique ``batch_id``. Published rows are derived
        from the counts this batch committed, so a retry after the upsert completes the append.
        """
        batch_id = batch_id or str(batch_number)
        batch_df = ratings.selectExpr(
            "user_id", "movie_id", "rating AS movie_rating", "rated_at"
        )
        self._counts.upsert(batch_id, self._counted(batch_df, batch_number))
        popular_counts = self._counts.changes(batch_id).filter(_IS_POPULAR)
        matched = batch_df.join(popular_counts, "movie_id", "left_semi")
        self._published.append(
            batch_id, matched.unionByName(popular_counts.selectExpr("inline(held)"))
        )

    def _counted(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        """Compute updated counts. Newly popular movies still retain their buffered ratings."""
        ratings_to_buffer = (
            top_k_per_group(batch_df, ["movie_id"], ["movie_id"], POPULARITY_THRESHOLD)
            .groupBy("movie_id")
            .agg(
                F.expr(
                    f"collect_list(struct({', '.join(batch_df.columns)})) AS first_few"
                )
            )
        )
        return (
            rating_counts(batch_df)
            .withColumnRenamed("n_ratings", "n_arrived")
            .join(ratings_to_buffer.hint("merge"), "movie_id")
            .join(self._counts.read(), "movie_id", "left")
            .withColumn("n_ratings", F.expr("zeroifnull(n_ratings) + n_arrived"))
            .selectExpr(
                "movie_id",
                "n_ratings",
                f"nvl(entered_with, if({_IS_POPULAR}, {batch_number}, NULL)) AS entered_with",
                f"nvl(n_at_entry, if({_IS_POPULAR}, n_ratings, NULL)) AS n_at_entry",
                f"CASE WHEN NOT {_IS_POPULAR} THEN nvl(held || first_few, first_few) "
                "WHEN entered_with IS NULL THEN held END AS held",
            )
        )

    def movies(self) -> DataFrame:
        """Return popular movies with the batch number and rating count at which they qualified."""
        return self._counts.read().filter(_IS_POPULAR).drop("held")

    def ratings(self) -> DataFrame:
        """Return all rating rows for popular movies."""
        return self._published.read()


def refresh_popular_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored catalog in yearly batches and report when each movie entered it.

    Ratings without a valid timestamp are processed first, as year 0. Later runs ingest any rows
    added since the previous run, including late-arriving rows for earlier years.
    """
    catalog = IncrementalCatalog(spark, resolve_output_folder(spark, output_dir))
    catalog.catch_up(read_table(spark, input_dir, "ratings"))
    entered_year = F.col("entered_with").cast("int").alias("entered_year")
    return catalog.movies().select("movie_id", "n_ratings", entered_year, "n_at_entry")

"""End-to-end pipeline for movie recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelward.plans.movies.catalog import write_catalog, viewing_events
from reelward.plans.movies.features import MovieFeatures
from reelward.plans.movies.profiles import EXPORT_SCHEMA, export_lists, recommend_unseen
from reelward.session import run_concurrently
from reelward.sources.csv_files import read_csv
from reelward.sources.tables import read_tables, row_counts, write_table
from reelward.sources.workspace import resolve_output_folder


def movie_deployment_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog, events and features, export recommendations, and return row counts.

    Both inputs are validated before anything is written. Every output is fully overwritten and
    never depends on outputs of an earlier run, so an interrupted run can safely be restarted.
    """
    ratings, movies = read_tables(spark, input_dir, "ratings", "movies")
    folder = resolve_output_folder(spark, output_dir)
    catalog = write_catalog(ratings, movies, folder)
    ratings_final = catalog["ratings_final"]
    movies_final = catalog["movies_final"]
    events = viewing_events(ratings_final, movies_final)
    features = MovieFeatures.of(movies_final)

    def export_recommendations() -> DataFrame:
        path = export_lists(recommend_unseen(ratings_final, features), folder)
        return read_csv(spark, path, EXPORT_SCHEMA)

    steps = {
        "rating_events": lambda: write_table(events, folder, "rating_events"),
        "movie_features": lambda: features.store(folder),
        "recommendations": export_recommendations,
    }
    outputs = run_concurrently(spark, *steps.values())
    return row_counts({**catalog, **dict(zip(steps, outputs, strict=True))})
